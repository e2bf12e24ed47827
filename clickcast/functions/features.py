"""Per-row feature rules as Spark ``Column`` expressions.

Every rule here is a pure function of one row, built from Spark built-ins only, so it runs inside
whole-stage code generation, never needs a shuffle and gives the same answer for a row whatever
batch it arrives in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating systems kept by name after lower-casing; everything else becomes "other".
KNOWN_OS = ("ios", "android")
OTHER_OS = "other"

# Bid-floor bands: (upper bound, exclusive) -> label, in rising order; then the top band and the
# text used for a missing price.
BID_BANDS = ((2.0, "<2"), (4.0, ">=2 & <4"), (10.0, ">=4 & <10"))
BID_TOP_BAND = ">=10"
MISSING_TEXT = "null"

# Banner size classes, first match wins. Each entry is (width test, height test, class); a test is
# (operator, bound) or None for "no condition on this side". w = size[0], h = size[1].
SIZE_CLASSES = (
    (("=", 320), ("=", 480), "320*480"),
    ((">", 500), (">", 500), "big"),
    (None, (">", 500), "bigheight"),
    ((">", 500), None, "biglarge"),
    ((">", 400), (">", 400), "littleBig"),
    (None, (">", 400), "littlebigheight"),
    ((">", 400), None, "littlebiglarge"),
    ((">", 300), (">", 300), "mediumBig"),
    (None, (">", 300), "mediumheight"),
    ((">", 300), None, "mediumlarge"),
    ((">", 200), (">", 200), "medium"),
    (None, (">", 200), "height"),
    ((">", 200), None, "large"),
    (("<", 200), ("<", 200), "small"),
)
SIZE_NOT_NULL = "notNull"

# Number of IAB interest categories that get a flag column C1..C26.
INTEREST_CATEGORIES = 26

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_click(label: Column | str) -> Column:
    """True for a clicked impression; false and null labels are non-clicks. Never null."""
    return F.coalesce(_col(label) == F.lit(True), F.lit(False))


def click_filter(label: Column | str) -> Column:
    """Filter form of :func:`is_click` (``label = true``); Parquet scans can evaluate it."""
    return _col(label) == F.lit(True)


def non_click_filter(label: Column | str) -> Column:
    """Filter form of "not a click" (false or null); Parquet scans can evaluate it."""
    return (_col(label) == F.lit(False)) | _col(label).isNull()


def encode_label(label: Column | str) -> Column:
    """Boolean click label as the double the models train on: true is 1.0, false and null 0.0."""
    return F.when(_col(label) == F.lit(True), F.lit(1.0)).otherwise(F.lit(0.0))


def label_from_text(value: Column | str) -> Column:
    """Label from loosely typed input: true, 1 or 1.0 (any case) is a click, anything else not."""
    text = F.lower(F.trim(_col(value).cast("string")))
    return F.when(text.isin("true", "1", "1.0"), F.lit(1.0)).otherwise(F.lit(0.0))


def normalize_os(os: Column | str) -> Column:
    """Lower-case the OS and keep ``ios``/``android``; anything else, null included, is ``other``.

    There is deliberately no trimming: `` iOS`` is ``other``.
    """
    lowered = F.lower(_col(os))
    return F.when(lowered.isin(*KNOWN_OS), lowered).otherwise(F.lit(OTHER_OS))


def bid_floor_band(bid: Column | str) -> Column:
    """Band a bid-floor price; edges belong to the upper band and a missing price is ``"null"``."""
    price = _col(bid)
    expr = None
    for bound, label in BID_BANDS:
        cond = price < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(price >= F.lit(BID_BANDS[-1][0]), F.lit(BID_TOP_BAND)).otherwise(
        F.lit(MISSING_TEXT)
    )


def hour_of_day(epoch_seconds: Column | str) -> Column:
    """UTC hour of day (0-23) of an epoch-seconds value, independent of the session time zone.

    Arithmetic on the epoch value (exact for these magnitudes): ``pmod`` keeps times before 1970
    in range (-1 is 23).
    """
    ts = _col(epoch_seconds).cast("bigint")
    return F.floor(F.pmod(ts, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


# Epoch values at or above this are taken as milliseconds by ``epoch_seconds_lenient``: as seconds
# they would fall after the year 5000, as milliseconds they are after 1973.
MILLISECOND_EPOCH_FLOOR = 100_000_000_000
FIRST_SECOND = -62_135_596_800  # start of the year 1
LAST_MILLISECOND = 253_402_300_799_999  # end of the year 9999


def epoch_seconds_lenient(epoch: Column | str) -> Column:
    """Epoch seconds, reading implausibly large values as milliseconds (for reports by date)."""
    ts = _col(epoch).cast("bigint")
    return F.when(ts >= F.lit(MILLISECOND_EPOCH_FLOOR), F.floor(ts / F.lit(1000))).otherwise(ts)


def epoch_milliseconds(epoch: Column | str) -> Column:
    """Epoch milliseconds of a value in either unit, told apart as in :func:`epoch_seconds_lenient`.

    Null for times outside the years 1 to 9999, which timestamps can't hold.
    """
    ts = _col(epoch).cast("bigint")
    ms = F.when(ts >= F.lit(MILLISECOND_EPOCH_FLOOR), ts).when(ts >= F.lit(FIRST_SECOND), ts * F.lit(1000))
    return F.when(ms <= F.lit(LAST_MILLISECOND), ms)


def hour_start(epoch_seconds: Column | str) -> Column:
    """Start of the UTC hour holding an epoch-seconds value, as a timestamp."""
    ts = _col(epoch_seconds).cast("bigint")
    return F.timestamp_seconds(ts - F.pmod(ts, F.lit(SECONDS_PER_HOUR)))


def utc_date(epoch_seconds: Column | str) -> Column:
    """The UTC date of an epoch-seconds value, independent of the session time zone."""
    days = F.floor(_col(epoch_seconds).cast("bigint") / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def _size_test(side: Column, test) -> Column | None:
    if test is None:
        return None
    op, bound = test
    if op == "=":
        return side == F.lit(bound)
    if op == ">":
        return side > F.lit(bound)
    return side < F.lit(bound)


def banner_size_class(size: Column | str) -> Column:
    """Classify a ``[width, height]`` banner into one of 16 size classes.

    Missing or null elements make a comparison false; elements after the second are ignored.
    """
    arr = _col(size)
    w = F.get(arr, 0)
    h = F.get(arr, 1)
    expr = None
    for w_test, h_test, label in SIZE_CLASSES:
        parts = [t for t in (_size_test(w, w_test), _size_test(h, h_test)) if t is not None]
        cond = parts[0] if len(parts) == 1 else parts[0] & parts[1]
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(arr.isNotNull(), F.lit(SIZE_NOT_NULL)).otherwise(F.lit(MISSING_TEXT))


def fill_media(media: Column | str) -> Column:
    """A missing media id becomes the text ``"null"``; empty text stays empty."""
    return F.coalesce(_col(media), F.lit(MISSING_TEXT))


def interest_flag_names(count: int = INTEREST_CATEGORIES) -> list[str]:
    return [f"C{n}" for n in range(1, count + 1)]


def interest_flags_substring(interests: Column | str) -> dict[str, Column]:
    """Flags C1..C26 by case-sensitive substring, the default matching rule.

    C1 and C2 need ``IAB1-``/``IAB1,`` (resp. ``IAB2``) so a lone or final ``IAB1`` sets nothing;
    C3..C26 match ``IAB<n>`` anywhere, so ``IAB30`` sets C3. Null text gives 0.0 everywhere.
    """
    text = _col(interests)
    flags = {}
    for n in range(1, INTEREST_CATEGORIES + 1):
        code = f"IAB{n}"
        if n <= 2:
            cond = text.contains(code + "-") | text.contains(code + ",")
        else:
            cond = text.contains(code)
        flags[f"C{n}"] = F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))
    return flags


# A whole interest code: a comma-separated piece, trimmed of spaces, that is IAB<n> optionally
# followed by a hyphen and anything. Group 1 is n. The look-ahead leaves the comma for the next piece.
INTEREST_TOKEN_PATTERN = r"(?:^|,) *IAB([0-9]+)(?:-[^,]*| *)(?=,|$)"


def interest_codes(interests: Column | str) -> Column:
    """The category numbers (as text) of the whole codes in an interest list; one regex pass."""
    return F.regexp_extract_all(_col(interests), F.lit(INTEREST_TOKEN_PATTERN), 1)


def interest_flags_token(interests: Column | str) -> dict[str, Column]:
    """Flags C1..C26 by whole codes: ``IAB1`` alone sets C1, ``IAB30`` sets nothing."""
    codes = F.coalesce(interest_codes(interests), F.array().cast("array<string>"))
    return {
        f"C{n}": F.when(F.array_contains(codes, F.lit(str(n))), F.lit(1.0)).otherwise(F.lit(0.0))
        for n in range(1, INTEREST_CATEGORIES + 1)
    }


def interest_flags(interests: Column | str, match: str = "substring") -> dict[str, Column]:
    """Interest flags by ``match="substring"`` (the default) or ``match="token"``."""
    if match == "substring":
        return interest_flags_substring(interests)
    if match == "token":
        return interest_flags_token(interests)
    raise ValueError(f"unknown interest match mode {match!r}; use 'substring' or 'token'")
