"""Column expressions shared by the readers, writers and operators."""

from affinity.functions.text import (
    id_or_null,
    java_double_text,
    whitespace_tokens,
)

__all__ = ["id_or_null", "java_double_text", "whitespace_tokens"]
