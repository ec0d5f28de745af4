"""Column-expression helpers for trimming, typing, URLs, labels and fixed-width text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The white-space characters that Python's str.strip() removes: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, NBSP, OGHAM SPACE MARK,
# EN QUAD through HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space, NBSP and newlines included."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def clean_text(col: Column) -> Column:
    """Trimmed text with 'N/A' and empty text as null."""
    t = trim_ws(col)
    return F.when((t == "") | (t == "N/A"), F.lit(None).cast("string")).otherwise(t)


def typed(col: Column, dtype: T.DataType) -> Column:
    """Type raw cell text: trimmed; 'N/A', empty or unparseable text becomes null."""
    t = clean_text(col)
    if isinstance(dtype, T.StringType):
        return t
    if isinstance(dtype, T.DateType):
        return F.try_to_date(t, "yyyy-MM-dd")
    return t.try_cast(dtype)


def join_url(href: Column, base: str) -> Column:
    """Resolve an href the way a browser does against the site root page."""
    root = base.rstrip("/")
    return (
        F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(F.lit("https:"), href))
        .when(href.startswith("/"), F.concat(F.lit(root), href))
        .otherwise(F.concat(F.lit(root + "/"), href))
    )


def title_label(col: Column) -> Column:
    """Display label of a key: '_' to space, then a capital after every non-letter.

    'multi-layer_perceptron' -> 'Multi-Layer Perceptron', 'sgdregressor' -> 'Sgdregressor'.
    """
    s = F.lower(F.regexp_replace(col, "_", " "))
    chars = F.split(s, "")
    return F.array_join(
        F.transform(
            chars,
            lambda c, i: F.when(
                (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(c)
            ).otherwise(c),
        ),
        "",
    )


def fixed(col: Column, decimals: int) -> Column:
    """Number with a fixed count of decimals, rounded half to even on the exact binary value."""
    return F.regexp_replace(F.format_number(col, decimals), ",", "")


def pad_right(col: Column, width: int) -> Column:
    """Left-aligned text in at least ``width`` columns; longer text is not cut."""
    return F.format_string(f"%-{width}s", col)


def pad_left(col: Column, width: int) -> Column:
    """Right-aligned text in at least ``width`` columns; longer text is not cut."""
    return F.format_string(f"%{width}s", col)
