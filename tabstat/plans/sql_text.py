"""Builders for expected-result SQL texts (views named like the tables).

The jobs' ``*_SQL`` constants state their results in plain SQL; the tests
run them on DuckDB over the same tables and compare.
"""

from __future__ import annotations


def present(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c})"


def with_prefix(cte: str | None, more: str = "") -> str:
    parts = [p for p in (cte, more) if p]
    return ("WITH " + ", ".join(parts) + " ") if parts else ""


def describe_wide(cte: str | None, source: str, cols: list[str], fractions: list[float], labels: list[str]) -> str:
    """summary / one column per input; count, mean, stddev, min, max, percentiles."""
    stat_exprs = [
        ("count", "CAST(count({c}) AS DOUBLE)"),
        ("mean", "avg({c})"),
        ("stddev", "stddev_samp({c})"),
        ("min", "min({c})"),
        ("max", "max({c})"),
    ] + [(lab, f"quantile_cont({{c}}, {p})") for lab, p in zip(labels, fractions)]
    parts = []
    for name, e in stat_exprs:
        sel = ", ".join(
            f"(SELECT CAST({e.format(c=f'CAST({c} AS DOUBLE)')} AS DOUBLE) FROM {source} WHERE {present(c)}) AS {c}" for c in cols
        )
        parts.append(f"SELECT '{name}' AS summary, {sel}")
    return with_prefix(cte) + "\nUNION ALL\n".join(parts)


def describe_long(source: str, cols: list[str]) -> str:
    """column_name, count, mean, stddev, min, max."""
    parts = [
        f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max "
        f"FROM (SELECT CAST({c} AS DOUBLE) AS x FROM {source} WHERE {present(c)})"
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


def corr_long(cte: str | None, source: str, cols: list[str]) -> str:
    where = " AND ".join(present(c) for c in cols)
    pairs = []
    for a in cols:
        for b in cols:
            if a == b:
                pairs.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(1.0 AS DOUBLE) AS corr")
                continue
            e = f"CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL ELSE corr({a}, {b}) END"
            pairs.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({e} AS DOUBLE) AS corr FROM rows")
    return with_prefix(cte, f"rows AS (SELECT * FROM {source} WHERE {where})") + "\nUNION ALL\n".join(pairs)


def histogram(cte: str | None, source: str, col: str, bins: int = 10) -> str:
    return with_prefix(cte, f"v AS (SELECT CAST({col} AS DOUBLE) AS x FROM {source} WHERE {present(col)})") + f"""
, b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
w AS (SELECT lo, hi, (hi - lo) / {bins} AS w FROM b),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS blo,
         CASE WHEN i = {bins - 1} THEN hi ELSE lo + (i + 1) * w END AS bhi FROM w, range({bins}) t(i)),
c AS (SELECT CAST(least(floor((x - lo) / w), {bins - 1}) AS INTEGER) AS bin, count(*) AS n FROM v, w GROUP BY 1)
SELECT bins.bin, bins.blo AS lo, bins.bhi AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN c USING (bin)
"""


def fixed_bins(source: str, col: str, edges: list[float]) -> str:
    k = len(edges) - 1
    cases = " ".join(
        f"WHEN x >= {edges[i]} AND x {'<=' if i == k - 1 else '<'} {edges[i + 1]} THEN {i}" for i in range(k)
    )
    frame = " UNION ALL ".join(f"SELECT {i} AS bin, {float(edges[i])} AS lo, {float(edges[i + 1])} AS hi" for i in range(k))
    return f"""
WITH v AS (SELECT CAST({col} AS DOUBLE) AS x FROM {source} WHERE {present(col)}),
c AS (SELECT CASE {cases} END AS bin, count(*) AS n FROM v GROUP BY 1),
f AS ({frame})
SELECT CAST(f.bin AS INTEGER) AS bin, CAST(f.lo AS DOUBLE) AS lo, CAST(f.hi AS DOUBLE) AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM f LEFT JOIN c USING (bin)
"""


def box(cte: str | None, source: str, col: str) -> str:
    return with_prefix(cte, f"v AS (SELECT CAST({col} AS DOUBLE) AS x FROM {source} WHERE {present(col)})") + """
, q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT q1, med, q3, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q)
SELECT f.q1, f.med AS median, f.q3,
  (SELECT min(x) FROM v WHERE x >= f.flo) AS whisker_lo,
  (SELECT max(x) FROM v WHERE x <= f.fhi) AS whisker_hi,
  CAST((SELECT count(*) FROM v WHERE x < f.flo OR x > f.fhi) AS BIGINT) AS n_outliers,
  CAST((SELECT count(*) FROM v) AS BIGINT) AS n
FROM f
"""


def pair_density(source: str, cols: list[str], bins: int = 10) -> str:
    where = " AND ".join(present(c) for c in cols)
    bounds = ", ".join(f"min(CAST({c} AS DOUBLE)) AS lo_{c}, max(CAST({c} AS DOUBLE)) AS hi_{c}" for c in cols)
    binned = ", ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN 0 ELSE CAST(least(floor((CAST({c} AS DOUBLE) - lo_{c}) / ((hi_{c} - lo_{c}) / {bins})), {bins - 1}) AS INTEGER) END AS b_{c}"
        for c in cols
    )
    parts = [
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, b_{a} AS bin_a, b_{b} AS bin_b, count(*) AS n FROM binned GROUP BY 3, 4"
        for a in cols
        for b in cols
    ]
    return (
        f"WITH rows AS (SELECT * FROM {source} WHERE {where}), b AS (SELECT {bounds} FROM rows), "
        f"binned AS (SELECT {binned} FROM rows, b) "
        + "\nUNION ALL\n".join(parts)
    )
