"""DuckDB SQL fragments that state the per-row rules independently of Spark.

The jobs' reference SQL (the ``*_SQL`` constants beside each job) is built from these; tests run
it in DuckDB over the same Parquet tables and compare the results with the Spark jobs.
"""

from __future__ import annotations

from clickcast.functions.features import BID_BANDS, BID_TOP_BAND, MISSING_TEXT, SIZE_CLASSES, SIZE_NOT_NULL


def os_sql(c: str = "os") -> str:
    return f"CASE WHEN lower({c}) IN ('ios', 'android') THEN lower({c}) ELSE 'other' END"


def label_sql(c: str = "label") -> str:
    return f"CAST(CASE WHEN {c} THEN 1.0 ELSE 0.0 END AS DOUBLE)"


def band_sql(c: str = "bidFloor") -> str:
    parts = [f"WHEN {c} < {bound} THEN '{label}'" for bound, label in BID_BANDS]
    parts.append(f"WHEN {c} >= {BID_BANDS[-1][0]} THEN '{BID_TOP_BAND}'")
    return "CASE " + " ".join(parts) + f" ELSE '{MISSING_TEXT}' END"


def hour_sql(c: str = "timestamp") -> str:
    return f"CAST(((({c} % 86400) + 86400) % 86400) // 3600 AS INTEGER)"


def milliseconds_sql(c: str = "timestamp") -> str:
    return f"CASE WHEN {c} >= 100000000000 THEN {c} ELSE {c} * 1000 END"


def size_sql(c: str = "size") -> str:
    w, h = f"{c}[1]", f"{c}[2]"
    parts = []
    for w_test, h_test, label in SIZE_CLASSES:
        conds = []
        if w_test:
            conds.append(f"{w} {w_test[0]} {w_test[1]}")
        if h_test:
            conds.append(f"{h} {h_test[0]} {h_test[1]}")
        parts.append(f"WHEN {' AND '.join(conds)} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" WHEN {c} IS NOT NULL THEN '{SIZE_NOT_NULL}' ELSE '{MISSING_TEXT}' END"


def media_sql(c: str = "media") -> str:
    return f"coalesce({c}, '{MISSING_TEXT}')"


def flag_substring_sql(n: int, c: str = "interests") -> str:
    if n <= 2:
        cond = f"(contains({c}, 'IAB{n}-') OR contains({c}, 'IAB{n},'))"
    else:
        cond = f"contains({c}, 'IAB{n}')"
    return f"CAST(CASE WHEN {cond} THEN 1.0 ELSE 0.0 END AS DOUBLE)"


def flag_token_sql(n: int, c: str = "interests") -> str:
    piece = f"list_filter(string_split(coalesce({c}, ''), ','), lambda x: regexp_full_match(trim(x, ' '), 'IAB{n}(-.*)?'))"
    return f"CAST(CASE WHEN len({piece}) > 0 THEN 1.0 ELSE 0.0 END AS DOUBLE)"


def cleaned_sql(source: str = "impressions", with_label: bool = True) -> str:
    """The cleaned table as SQL, in the column order of the cleaned impression table."""
    cols = ["impid"]
    if with_label:
        cols.append(f"{label_sql()} AS label")
    cols += [
        f"{os_sql()} AS os", "appOrSite", f"{band_sql()} AS bidFloor", "publisher",
        f"{hour_sql()} AS hour", f"{size_sql()} AS sizeReset", f"{media_sql()} AS media",
    ]
    cols += [f"{flag_substring_sql(n)} AS C{n}" for n in range(1, 27)]
    return f"SELECT {', '.join(cols)} FROM {source}"


PAIRS_SQL = (
    "lab AS (SELECT impid, CAST(max(CASE WHEN label THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS label "
    "FROM impressions WHERE impid IS NOT NULL GROUP BY impid), "
    "pairs AS (SELECT s.model, s.impid, s.score, s.prediction, l.label FROM model_scores s "
    "JOIN lab l ON s.impid = l.impid WHERE s.score IS NOT NULL AND s.prediction IS NOT NULL)"
)

CELLS_SQL = (
    "cells AS (SELECT model, count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, "
    "count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn, "
    "count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp, "
    "count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn, count(*) AS total FROM pairs GROUP BY model)"
)

THRESHOLDS_SQL = (
    "per_t AS (SELECT model, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, "
    "count(*) FILTER (WHERE label = 0) AS neg FROM pairs GROUP BY model, score), "
    "cum AS (SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY threshold DESC) AS cum_pos, "
    "sum(neg) OVER (PARTITION BY model ORDER BY threshold DESC) AS cum_neg, "
    "sum(pos) OVER (PARTITION BY model) AS total_pos, sum(neg) OVER (PARTITION BY model) AS total_neg FROM per_t)"
)
