"""Text columns: label parsing, validity, UTF-16 length and whitespace tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, the set the tokenizer cuts at: space, tab, LF, VT, FF, CR. A non-breaking
# space is not white space here.
WHITE_SPACE = " \t\n\x0b\f\r"
_WS = r"[ \t\n\x0B\f\r]"

# A finite decimal number: optional sign, digits with optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def label_value(label: Column) -> Column:
    """The number a raw string label denotes, or null.

    The label is trimmed of white space and must then be a finite decimal number with an
    optional sign, fraction and exponent: ``' 1'``, ``'1.0'``, ``'1e0'`` give 1.0, while
    ``'pos'``, ``''``, ``'NaN'``, ``'inf'`` and ``'1 0'`` give null.
    """
    t = trim_ws(label)
    v = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def is_valid_label(label: Column) -> Column:
    """True exactly when the label denotes 0 or 1; never null."""
    return F.coalesce(label_value(label).isin(0.0, 1.0), F.lit(False))


def validation_outcome(label: Column, text: Column) -> Column:
    """'bad_label', else 'null_text', else 'ok' -- the reason a training row is set aside."""
    return (
        F.when(~is_valid_label(label), F.lit("bad_label"))
        .when(text.isNull(), F.lit("null_text"))
        .otherwise(F.lit("ok"))
    )


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2, CR/LF counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("long")


def tokens(text: Column) -> Column:
    """Lower-case the text and cut it at every single white-space character.

    Empty tokens from leading or doubled white space are kept and empty tokens at the end
    are dropped, so ``'a  b'`` gives ``['a', '', 'b']``, ``'a  '`` gives ``['a']``, ``''``
    gives ``['']`` and ``'  '`` gives ``[]``. This is the rule of MLlib's ``Tokenizer``,
    written as built-in expressions so it stays in generated code.
    """
    stripped = F.rtrim(F.lower(text), F.lit(WHITE_SPACE))
    return (
        F.when((stripped == "") & (text != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _WS, -1))
    )
