"""The analysis jobs restated as DuckDB SQL over the raw tables.

Each constant states what one job returns, independently of the Spark code,
so tests can compare the two.  The raw tables are expected as views named
``building_survey``, ``subscription_blocks``, ``billed_volume`` and
``billed_value``.  Rounding is half to even (``round_even``), as in the jobs.
"""

from __future__ import annotations

from aqueduct.functions.periods import LAYOUTS, MONTH_ABBREVIATIONS, MONTH_NAMES, TRAILING_TIME_PATTERN
from aqueduct.functions.status import ILLEGAL_SPELLINGS, LEGAL_SPELLINGS, NON_USER_SPELLINGS
from aqueduct.functions.text import MISSING_TOKENS, NUMERIC_PATTERN, UNICODE_WHITE_SPACE
from aqueduct.params import DEFAULTS

# --- expression builders ----------------------------------------------------------------------


def _num(x: float) -> str:
    """A double literal (DuckDB reads plain decimals as DECIMAL)."""
    text = repr(float(x))
    return text if "e" in text else f"{text}e0"


def _strs(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_WS = "".join(f"\\x{{{ord(c):x}}}" for c in UNICODE_WHITE_SPACE)


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {_strip(c)} = '' OR {_strip(c)} IN ({_strs(MISSING_TOKENS)}))"


def _numeric(c: str) -> str:
    return f"coalesce(regexp_matches({_strip(c)}, '{NUMERIC_PATTERN}'), false)"


def _key(c: str) -> str:
    return f"(CASE WHEN {_numeric(c)} THEN CAST(trunc(TRY_CAST({_strip(c)} AS DOUBLE)) AS BIGINT) END)"


def _amount(c: str) -> str:
    return f"(CASE WHEN {_numeric(c)} THEN TRY_CAST({_strip(c)} AS DOUBLE) ELSE 0e0 END)"


def _rnd(x: str, digits: int) -> str:
    if digits >= 0:
        return f"(round_even(({x}) * {_num(10 ** digits)}, 0) / {_num(10 ** digits)} + 0e0)"
    return f"(round_even(({x}) / {_num(10 ** -digits)}, 0) * {_num(10 ** -digits)} + 0e0)"


def _pct(part: str, whole: str, digits: int | None = 1) -> str:
    ratio = f"({part}) / ({whole}) * 100e0"
    return f"(CASE WHEN ({whole}) = 0 THEN 0e0 ELSE {_rnd(ratio, digits) if digits is not None else ratio} END)"


def _period_expr(label: str) -> str:
    text = f"regexp_replace({label}, '{TRAILING_TIME_PATTERN}', '')"
    cases = []
    for _, pattern, fields in LAYOUTS:
        rx = f"^{pattern}$"

        def grp(i: int) -> str:
            return f"regexp_extract({text}, '{rx}', {i})"

        parts = {f: grp(i + 1) for i, f in enumerate(fields)}
        year = f"CAST({parts['y']} AS INTEGER)"
        if pattern.endswith("{2})"):
            year = f"({year} + 2000)"
        if "m" in parts:
            month = f"CAST({parts['m']} AS INTEGER)"
        else:
            names = MONTH_ABBREVIATIONS if "a" in parts else MONTH_NAMES
            name = parts.get("a") or parts.get("n")
            month = f"nullif(list_position([{_strs(names)}], lower({name})), 0)"
        day = f"CAST({parts['d']} AS INTEGER)" if "d" in parts else "1"
        date = f"try_cast(printf('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE)"
        cases.append(f"CASE WHEN regexp_matches({text}, '{rx}') THEN {date} END")
    return f"CAST(date_trunc('month', coalesce({', '.join(cases)})) AS DATE)"


def _user_type(c: str) -> str:
    s = f"lower({_strip(c)})"
    return (f"CASE WHEN {c} IS NULL OR {_strip(c)} = '' THEN 'No Data' "
            f"WHEN {s} IN ({_strs(LEGAL_SPELLINGS)}) THEN 'Legal' "
            f"WHEN {s} IN ({_strs(ILLEGAL_SPELLINGS)}) THEN 'Illegal' "
            f"WHEN {s} IN ({_strs(NON_USER_SPELLINGS)}) THEN 'Non-user' ELSE 'Unexpected' END")


# --- shared relations -------------------------------------------------------------------------

CLASSIFIED_SQL = f"""
SELECT row_id, x, y, zone, block_number AS block_id, dma, status, {_user_type('status')} AS user_type
FROM building_survey"""

VALID_SQL = f"SELECT * FROM ({CLASSIFIED_SQL}) WHERE user_type <> 'Unexpected'"

LINK_ROWS_SQL = f"""
SELECT row_id, subscription_number, block_number,
       CASE WHEN {_missing('subscription_number')} THEN 0 ELSE {_key('subscription_number')} END AS subscription_id,
       CASE WHEN {_missing('block_number')} THEN 0 ELSE {_key('block_number')} END AS block_id
FROM subscription_blocks"""

LINKS_SQL = f"""
SELECT subscription_id, arg_min(block_id, row_id) AS block_id, min(row_id) AS row_id
FROM ({LINK_ROWS_SQL}) WHERE subscription_id IS NOT NULL AND block_id IS NOT NULL
GROUP BY subscription_id"""


def cells_sql(table: str) -> str:
    """Parsed cells of one billing table."""
    return f"""
SELECT b.row_id, b.source_file, b.subscription_number, b.period_label, b.amount AS raw_amount, b.loaded_at,
       lp.period, {_key('b.subscription_number')} AS subscription_id, {_amount('b.amount')} AS amount
FROM {table} b LEFT JOIN (
  SELECT period_label, {_period_expr('period_label')} AS period FROM (SELECT DISTINCT period_label FROM {table})
) lp USING (period_label)"""


def ledger_sql(table: str, measure: str) -> str:
    return f"""
SELECT subscription_id, period, arg_min(amount, row_id) AS {measure}, min(row_id) AS row_id,
       arg_min(source_file, row_id) AS source_file
FROM ({cells_sql(table)}) WHERE period IS NOT NULL AND subscription_id IS NOT NULL
GROUP BY subscription_id, period"""


VOLUME_SQL = ledger_sql("billed_volume", "volume")
VALUE_SQL = ledger_sql("billed_value", "value")

ASSIGNMENT_SQL = f"""
SELECT block_id, first_row_id, f.zone AS zone, f.dma AS dma, buildings, zone_count
FROM (SELECT block_id, min(row_id) AS first_row_id, arg_min({{'zone': zone, 'dma': dma}}, row_id) AS f,
             count(*) AS buildings, count(DISTINCT zone) AS zone_count
      FROM ({VALID_SQL}) WHERE block_id IS NOT NULL GROUP BY block_id)"""

_a = DEFAULTS
PROFILE_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({m}, {d}, {_rnd(f'((1e0 - {_num(_a.variation)}) * {_num(_a.mean_factor)} + {_num(_a.variation)} * {_num(f)}) * {_num(_a.litres)} * 12e0', 0)})"
    for m, (d, f) in enumerate(zip(_a.days, _a.factors), start=1)
) + ") AS p(month, days, lpd)"


def summary_sql(level: str) -> str:
    shares = ", ".join(
        f"CASE WHEN legal + illegal + non_user = 0 THEN 0e0 ELSE {n} / (legal + illegal + non_user) * 100e0 END AS {n}_share"
        for n in ("legal", "illegal", "non_user"))
    counts = f"""
SELECT {level} AS area, count(*) AS buildings, count_if(user_type = 'Legal') AS legal,
       count_if(user_type = 'Illegal') AS illegal, count_if(user_type = 'Non-user') AS non_user
FROM ({VALID_SQL}) WHERE {level} IS NOT NULL GROUP BY {level}"""
    unrounded = f"""
SELECT area, CAST(buildings AS BIGINT) AS buildings, CAST(legal AS BIGINT) AS legal, CAST(illegal AS BIGINT) AS illegal,
       CAST(non_user AS BIGINT) AS non_user, buildings * {_num(_a.floors)} * {_num(_a.people)} AS pop, {shares}
FROM ({counts})"""
    rounded = f"""
SELECT area AS {level}, buildings, {_rnd('pop', -2)} AS population,
       {_rnd('legal_share', 1)} AS legal_pct, {_rnd('illegal_share', 1)} AS illegal_pct,
       {_rnd('non_user_share', 1)} AS non_user_pct, pop, legal_share, illegal_share, non_user_share
FROM ({unrounded})"""
    return f"""
SELECT {level}, buildings, population, legal_pct, illegal_pct, non_user_pct,
       CAST(trunc(population * legal_pct / 100e0) AS BIGINT) AS legal_people,
       CAST(trunc(population * illegal_pct / 100e0) AS BIGINT) AS illegal_people,
       CAST(trunc(population * non_user_pct / 100e0) AS BIGINT) AS non_user_people,
       pop, legal_share, illegal_share, non_user_share
FROM ({rounded})"""


def demand_sql(level: str) -> str:
    m3 = _rnd("population * (1e0 - non_user_pct / 100e0) * lpd * days / 1000e0", -2)
    return f"""
SELECT s.{level}, p.month, p.days, p.lpd, {m3} AS demand_m3
FROM ({summary_sql(level)}) s, ({PROFILE_SQL}) p"""


def area_sums_sql(level: str, ledger: str, measure: str) -> str:
    return f"""
SELECT a.{level}, b.period, CAST(sum(b.{measure}) AS DOUBLE) AS {measure}
FROM (SELECT l.block_id, g.period, sum(CAST(g.{measure} AS DECIMAL(38,10))) AS {measure}
      FROM ({ledger}) g JOIN ({LINKS_SQL}) l USING (subscription_id) GROUP BY l.block_id, g.period) b
JOIN ({ASSIGNMENT_SQL}) a USING (block_id)
WHERE a.{level} IS NOT NULL GROUP BY a.{level}, b.period"""


def grid_sql(level: str, ledger: str) -> str:
    return f"""
SELECT s.{level}, p.period, d.demand_m3
FROM ({summary_sql(level)}) s, (SELECT DISTINCT period FROM ({ledger})) p, ({demand_sql(level)}) d
WHERE d.{level} = s.{level} AND d.month = month(p.period)"""


def volume_billing_sql(level: str) -> str:
    billed = _rnd("coalesce(b.volume, 0e0)", 0)
    rows = f"""
SELECT g.{level}, g.period, {billed} AS billed_m3, g.demand_m3
FROM ({grid_sql(level, VOLUME_SQL)}) g LEFT JOIN ({area_sums_sql(level, VOLUME_SQL, 'volume')}) b
  ON b.{level} = g.{level} AND b.period = g.period"""
    return f"SELECT {level}, period, billed_m3, demand_m3, {_pct('billed_m3', 'demand_m3')} AS pct_billed FROM ({rows})"


def losses_sql(level: str, price: float = DEFAULTS.price) -> str:
    billed = _rnd("coalesce(b.value, 0e0)", 0)
    rows = f"""
SELECT g.{level}, g.period, {billed} AS billed_value, g.demand_m3, g.demand_m3 * {_num(price)} AS expected_value
FROM ({grid_sql(level, VALUE_SQL)}) g LEFT JOIN ({area_sums_sql(level, VALUE_SQL, 'value')}) b
  ON b.{level} = g.{level} AND b.period = g.period"""
    return f"""
SELECT {level}, period, billed_value, demand_m3, expected_value,
       {_pct('billed_value', 'expected_value')} AS pct_billed_value, expected_value - billed_value AS loss
FROM ({rows})"""


def total_losses_sql(level: str) -> str:
    return f"SELECT '{level}' AS level, period, sum(loss) AS total_loss FROM ({losses_sql(level)}) GROUP BY period"


# --- one constant per job ---------------------------------------------------------------------

SURVEY_INGEST_SQL = VALID_SQL
UNEXPECTED_STATUSES_SQL = f"""
SELECT status, count(*) AS rows, min(row_id) AS first_row_id
FROM ({CLASSIFIED_SQL}) WHERE user_type = 'Unexpected' GROUP BY status"""
LINKS_INGEST_SQL = LINKS_SQL
BILLED_VOLUME_INGEST_SQL = VOLUME_SQL
BILLED_VALUE_INGEST_SQL = VALUE_SQL

ZONE_USER_SUMMARY_SQL = (f"SELECT zone, buildings, population, legal_pct, illegal_pct, non_user_pct, legal_people, "
                         f"illegal_people, non_user_people FROM ({summary_sql('zone')})")
DMA_USER_SUMMARY_SQL = (f"SELECT dma, buildings, population, legal_pct, illegal_pct, non_user_pct, legal_people, "
                        f"illegal_people, non_user_people FROM ({summary_sql('dma')})")
NETWORK_USER_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{lv}' AS level, {_rnd('sum(pop)', -2)} AS population,
       {_rnd('sum(legal_share * pop) / nullif(sum(pop), 0)', 1)} AS legal_pct,
       {_rnd('sum(illegal_share * pop) / nullif(sum(pop), 0)', 1)} AS illegal_pct,
       {_rnd('sum(non_user_share * pop) / nullif(sum(pop), 0)', 1)} AS non_user_pct
FROM ({summary_sql(lv)})""" for lv in ("zone", "dma"))

ZONE_MONTHLY_DEMAND_SQL = demand_sql("zone")
DMA_MONTHLY_DEMAND_SQL = demand_sql("dma")
NETWORK_MONTHLY_CONSUMPTION_SQL = f"""
SELECT p.month, p.lpd,
       {_rnd('p.lpd * c.people * p.days / 1000e0', -2)} AS consumption_m3,
       {_rnd('p.lpd * c.people * 31 / 1000e0', -2)} AS consumption_m3_31
FROM ({PROFILE_SQL}) p, (SELECT count(*) * {_num(_a.floors)} * {_num(_a.people)} AS people FROM ({VALID_SQL})) c"""

ZONE_VOLUME_BILLING_SQL = volume_billing_sql("zone")
DMA_VOLUME_BILLING_SQL = volume_billing_sql("dma")
ZONE_COMMERCIAL_LOSSES_SQL = losses_sql("zone")
DMA_COMMERCIAL_LOSSES_SQL = losses_sql("dma")
TOTAL_LOSSES_BY_PERIOD_SQL = f"{total_losses_sql('zone')} UNION ALL {total_losses_sql('dma')}"
AVERAGE_LOSSES_SQL = " UNION ALL ".join(
    f"""SELECT '{lv}' AS level, {lv} AS area, {_rnd('avg(loss)', -3)} AS average_loss FROM ({losses_sql(lv)}) GROUP BY {lv}
UNION ALL SELECT '{lv}', NULL, {_rnd('avg(total_loss)', -3)} FROM ({total_losses_sql(lv)})""" for lv in ("zone", "dma"))
AVERAGE_LOSSES_IN_RANGE_SQL = f"""
SELECT zone, {_rnd('avg(loss)', -3)} AS average_loss FROM ({losses_sql('zone')})
WHERE period BETWEEN DATE '2024-01-01' AND DATE '2024-06-01' GROUP BY zone
UNION ALL
SELECT NULL, {_rnd('avg(total_loss)', -3)} FROM ({total_losses_sql('zone')})
WHERE period BETWEEN DATE '2024-01-01' AND DATE '2024-06-01'"""
SELECTED_LOSSES_SQL = f"""
SELECT l.zone, l.period, l.loss, t.total_loss
FROM ({losses_sql('zone')}) l JOIN ({total_losses_sql('zone')}) t USING (period)
WHERE l.zone IN (1, 2, 3) AND l.period BETWEEN DATE '2023-04-01' AND DATE '2023-09-01'"""
PCT_BILLED_BY_YEAR_SQL = f"""
SELECT zone, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
       {_pct('billed_m3', 'demand_m3', None)} AS pct
FROM ({volume_billing_sql('zone')})"""
LOSS_PRICE_SCENARIOS_SQL = f"""
SELECT p.price, l.zone, l.period, l.demand_m3 * p.price AS expected_value,
       {_pct('l.billed_value', 'l.demand_m3 * p.price')} AS pct_billed_value,
       l.demand_m3 * p.price - l.billed_value AS loss
FROM ({losses_sql('zone')}) l, (VALUES (1.5e0), (2.0e0), (2.5e0), (3.0e0), (4.0e0)) AS p(price)"""
NETWORK_BILLING_GAP_SQL = f"""
SELECT b.period, b.billed_m3, c.consumption_m3, {_pct('b.billed_m3', 'c.consumption_m3')} AS pct_billed
FROM (SELECT period, {_rnd('CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE)', 0)} AS billed_m3
      FROM ({VOLUME_SQL}) GROUP BY period) b
JOIN ({NETWORK_MONTHLY_CONSUMPTION_SQL}) c ON c.month = month(b.period)"""

BLOCK_AREA_ASSIGNMENT_SQL = ASSIGNMENT_SQL


def _block_sums(ledger: str, measure: str) -> str:
    return f"""SELECT l.block_id, g.period, CAST(sum(CAST(g.{measure} AS DECIMAL(38,10))) AS DOUBLE) AS {measure}
FROM ({ledger}) g JOIN ({LINKS_SQL}) l USING (subscription_id) GROUP BY l.block_id, g.period"""


BLOCK_TOTALS_SQL = f"""
SELECT k.block_id, p.period, coalesce(v.volume, 0e0) AS volume, coalesce(w.value, 0e0) AS value
FROM (SELECT DISTINCT block_id FROM ({LINKS_SQL})) k
CROSS JOIN (SELECT period FROM ({VOLUME_SQL}) UNION SELECT period FROM ({VALUE_SQL})) p
LEFT JOIN ({_block_sums(VOLUME_SQL, 'volume')}) v ON v.block_id = k.block_id AND v.period = p.period
LEFT JOIN ({_block_sums(VALUE_SQL, 'value')}) w ON w.block_id = k.block_id AND w.period = p.period"""

BLOCKS_SPANNING_ZONES_SQL = f"""
SELECT a.block_id, a.zone AS assigned_zone, a.zone_count, a.buildings, coalesce(v.volume_total, 0e0) AS volume_total
FROM ({ASSIGNMENT_SQL}) a
LEFT JOIN (SELECT block_id, sum(volume) AS volume_total FROM ({_block_sums(VOLUME_SQL, 'volume')}) GROUP BY block_id) v
  USING (block_id)
WHERE a.zone_count >= 2"""

BUILDING_SUBSCRIPTIONS_SQL = f"""
SELECT b.row_id, b.block_id, l.subscription_id
FROM ({VALID_SQL}) b LEFT JOIN ({LINKS_SQL}) l ON l.block_id = b.block_id"""

SUBSCRIPTION_HISTORY_SQL = f"""
SELECT coalesce(v.subscription_id, w.subscription_id) AS subscription_id, coalesce(v.period, w.period) AS period,
       v.volume, w.value, l.block_id, a.zone, a.dma
FROM ({VOLUME_SQL}) v FULL JOIN ({VALUE_SQL}) w ON v.subscription_id = w.subscription_id AND v.period = w.period
LEFT JOIN ({LINKS_SQL}) l ON l.subscription_id = coalesce(v.subscription_id, w.subscription_id)
LEFT JOIN ({ASSIGNMENT_SQL}) a ON a.block_id = l.block_id"""


def _attributed(ledger: str, measure: str) -> str:
    return f"""
SELECT g.period, g.{measure} AS amount,
       CASE WHEN l.subscription_id IS NULL THEN 'no_link' WHEN a.block_id IS NULL THEN 'no_building'
            WHEN a.zone IS NULL THEN 'no_zone' END AS reason
FROM ({ledger}) g LEFT JOIN ({LINKS_SQL}) l USING (subscription_id)
LEFT JOIN ({ASSIGNMENT_SQL}) a ON a.block_id = l.block_id"""


UNATTRIBUTED_BILLS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, period, reason, count(*) AS subscriptions, sum(amount) AS amount
FROM ({_attributed(q, m)}) WHERE reason IS NOT NULL GROUP BY period, reason"""
    for m, q in (("volume", VOLUME_SQL), ("value", VALUE_SQL)))

LIST_AREAS_SQL = " UNION ALL ".join(
    f"""SELECT '{lv}' AS level, area, first_row_id, row_number() OVER (ORDER BY first_row_id, area) AS position,
       count(*) OVER () AS areas
FROM (SELECT {lv} AS area, min(row_id) AS first_row_id FROM ({VALID_SQL})
      WHERE user_type <> 'No Data' AND {lv} IS NOT NULL GROUP BY {lv})""" for lv in ("zone", "dma"))

MAP_CENTER_SQL = f"SELECT avg(x) AS lon, avg(y) AS lat, count(*) AS buildings FROM ({VALID_SQL}) WHERE x IS NOT NULL AND y IS NOT NULL"
MAP_EXTENT_SQL = f"""
SELECT min(x) AS min_lon, max(x) AS max_lon, min(y) AS min_lat, max(y) AS max_lat,
       max(x) - min(x) AS lon_range, max(y) - min(y) AS lat_range FROM ({VALID_SQL})"""

PERIOD_LABELS_SQL = f"""
SELECT period_label, {_period_expr('period_label')} AS period, count(DISTINCT source_file) AS sheets
FROM (SELECT period_label, source_file FROM billed_volume UNION ALL SELECT period_label, source_file FROM billed_value)
GROUP BY period_label"""

LIST_PERIODS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, period, CAST(row_number() OVER (ORDER BY period) AS INTEGER) AS position,
       period = min(period) OVER () AS is_first, period = max(period) OVER () AS is_last
FROM (SELECT DISTINCT period FROM ({q}))""" for m, q in (("volume", VOLUME_SQL), ("value", VALUE_SQL)))

LATE_BILL_ARRIVALS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, period, count(*) AS cells, count_if(delay > 60) AS late_cells, max(delay) AS max_delay_days
FROM (SELECT period, (epoch_us(loaded_at) - epoch_us(CAST(period + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000e0 AS delay
      FROM (SELECT DISTINCT ON (row_id, period_label) * FROM ({cells_sql(t)})) WHERE period IS NOT NULL)
GROUP BY period""" for m, t in (("volume", "billed_volume"), ("value", "billed_value")))

DISCARDED_DUPLICATE_BILLS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, c.subscription_id, count(*) AS cells, count(DISTINCT c.row_id) AS rows, sum(c.amount) AS amount
FROM (SELECT DISTINCT ON (row_id, period_label) * FROM ({cells_sql(t)})
      WHERE period IS NOT NULL AND subscription_id IS NOT NULL) c
JOIN ({ledger_sql(t, 'amount')}) w ON w.subscription_id = c.subscription_id AND w.period = c.period
WHERE c.row_id > w.row_id GROUP BY c.subscription_id""" for m, t in (("volume", "billed_volume"), ("value", "billed_value")))

SURVEY_QUALITY_BY_ZONE_SQL = f"""
SELECT zone, sum(n) AS rows, coalesce(sum(n) FILTER (WHERE user_type = 'Unexpected'), 0) AS unexpected,
       coalesce(sum(n) FILTER (WHERE user_type = 'No Data'), 0) AS no_data,
       coalesce(sum(n) FILTER (WHERE x IS NULL OR y IS NULL), 0) AS missing_xy,
       coalesce(sum(n) FILTER (WHERE x = 0 AND y = 0), 0) AS zero_xy,
       coalesce(sum(n) FILTER (WHERE block_id IS NULL), 0) AS missing_block,
       coalesce(sum(n) FILTER (WHERE block_id = 0), 0) AS placeholder_block, sum(n - 1) AS repeated
FROM (SELECT x, y, zone, block_id, dma, status, user_type, count(*) AS n FROM ({CLASSIFIED_SQL})
      GROUP BY ALL) GROUP BY zone"""

LINK_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows, count_if({_missing('subscription_number')}) AS missing_subscription,
       count_if({_missing('block_number')}) AS missing_block,
       count_if(subscription_id IS NULL OR block_id IS NULL) AS non_numeric_rows,
       count_if(subscription_id IS NOT NULL AND block_id IS NOT NULL AND (
           ({_numeric('subscription_number')} AND TRY_CAST({_strip('subscription_number')} AS DOUBLE) <> trunc(TRY_CAST({_strip('subscription_number')} AS DOUBLE)))
        OR ({_numeric('block_number')} AND TRY_CAST({_strip('block_number')} AS DOUBLE) <> trunc(TRY_CAST({_strip('block_number')} AS DOUBLE))))) AS fractional_keys,
       count_if(subscription_id IS NOT NULL AND block_id IS NOT NULL) - count(DISTINCT CASE WHEN block_id IS NOT NULL THEN subscription_id END) AS later_duplicates,
       count(DISTINCT CASE WHEN block_id IS NOT NULL THEN subscription_id END) AS subscriptions
FROM ({LINK_ROWS_SQL})"""

NON_NUMERIC_CELLS_SQL = " UNION ALL ".join(
    [f"""SELECT 'billed_{m}' AS source, row_id, period_label AS "column", raw_amount AS raw_value
FROM (SELECT DISTINCT ON (row_id, period_label) * FROM ({cells_sql(t)}))
WHERE period IS NOT NULL AND NOT {_missing('raw_amount')} AND NOT {_numeric('raw_amount')}
UNION ALL
SELECT DISTINCT 'billed_{m}', row_id, 'subscription_number', subscription_number FROM {t}
WHERE NOT {_missing('subscription_number')} AND NOT {_numeric('subscription_number')}"""
     for m, t in (("volume", "billed_volume"), ("value", "billed_value"))]
    + [f"""SELECT 'subscription_blocks', row_id, '{c}', {c} FROM subscription_blocks
WHERE NOT {_missing(c)} AND NOT {_numeric(c)}""" for c in ("subscription_number", "block_number")])


def _quality_sql(measure: str, table: str) -> str:
    cells = f"(SELECT DISTINCT ON (row_id, period_label) * FROM ({cells_sql(table)}))"
    per_file = f"""
SELECT source_file, count(DISTINCT row_id) AS sheet_rows, count_if(period IS NOT NULL) AS period_cells,
       count(DISTINCT CASE WHEN period IS NULL THEN period_label END) AS non_date_headers,
       count_if(period IS NOT NULL AND {_missing('raw_amount')}) AS blank_cells,
       count_if(period IS NOT NULL AND NOT {_missing('raw_amount')} AND NOT {_numeric('raw_amount')}) AS non_numeric_cells,
       count(DISTINCT CASE WHEN subscription_id IS NULL THEN row_id END) AS bad_subscription_rows,
       count(*) AS distinct_cells
FROM {cells} GROUP BY source_file"""
    repeated = f"""
SELECT source_file, sum(n - 1) AS repeated_rows
FROM (SELECT source_file, subscription_id, count(DISTINCT row_id) AS n FROM {cells}
      WHERE subscription_id IS NOT NULL GROUP BY source_file, subscription_id) GROUP BY source_file"""
    return f"""
SELECT '{measure}' AS measure, f.source_file, f.sheet_rows, f.period_cells, f.non_date_headers, f.blank_cells,
       f.non_numeric_cells, f.bad_subscription_rows, CAST(coalesce(r.repeated_rows, 0) AS BIGINT) AS repeated_rows,
       t.table_rows - f.distinct_cells AS repeated_deliveries
FROM ({per_file}) f
JOIN (SELECT source_file, count(*) AS table_rows FROM {table} GROUP BY source_file) t USING (source_file)
LEFT JOIN ({repeated}) r USING (source_file)"""


BILLING_QUALITY_BY_FILE_SQL = f"{_quality_sql('volume', 'billed_volume')} UNION ALL {_quality_sql('value', 'billed_value')}"


def loss_trend_sql(level: str, months: int = 3) -> str:
    """Each area's loss with the previous calendar month's loss and a trailing mean over ``months`` months."""
    frame = f"PARTITION BY {level} ORDER BY month_number RANGE BETWEEN"
    return f"""
SELECT {level}, period, loss,
       max(loss) OVER ({frame} 1 PRECEDING AND 1 PRECEDING) AS previous_loss,
       loss - max(loss) OVER ({frame} 1 PRECEDING AND 1 PRECEDING) AS loss_change,
       avg(loss) OVER ({frame} {months - 1} PRECEDING AND CURRENT ROW) AS trailing_mean_loss,
       count(*) OVER ({frame} {months - 1} PRECEDING AND CURRENT ROW) AS trailing_months
FROM (SELECT {level}, period, loss, year(period) * 12 + month(period) AS month_number FROM ({losses_sql(level)}))"""


ZONE_LOSS_TREND_SQL = loss_trend_sql("zone")
DMA_LOSS_TREND_SQL = loss_trend_sql("dma")

RESTATED_LEDGER_SQL = f"""
SELECT months_after, subscription_id, period, arg_min(amount, row_id) AS value
FROM ({cells_sql('billed_value')}), (SELECT unnest([1, 2, 3, 6, 12]) AS months_after)
WHERE period IS NOT NULL AND subscription_id IS NOT NULL AND epoch_us(loaded_at) < epoch_us(CAST(period + to_months(months_after + 1) AS TIMESTAMP))
GROUP BY months_after, subscription_id, period"""
LOSS_RESTATEMENTS_SQL = f"""
WITH billed AS (
  SELECT w.months_after, w.period, a.zone, CAST(sum(CAST(w.value AS DECIMAL(38,10))) AS DOUBLE) AS value
  FROM ({RESTATED_LEDGER_SQL}) w JOIN ({LINKS_SQL}) USING (subscription_id) JOIN ({ASSIGNMENT_SQL}) a USING (block_id)
  WHERE a.zone IS NOT NULL GROUP BY w.months_after, w.period, a.zone)
SELECT g.period, CAST(m.months_after AS INTEGER) AS months_after, CAST(g.period + to_months(CAST(m.months_after + 1 AS INTEGER)) AS TIMESTAMP) AS as_of,
       sum({_rnd('coalesce(b.value, 0e0)', 0)}) AS billed_value,
       sum(g.expected_value) - sum({_rnd('coalesce(b.value, 0e0)', 0)}) AS loss, sum(g.loss) AS final_loss
FROM ({losses_sql('zone')}) g CROSS JOIN (SELECT unnest([1, 2, 3, 6, 12]) AS months_after) m
LEFT JOIN billed b ON b.months_after = m.months_after AND b.period = g.period AND b.zone = g.zone
GROUP BY g.period, m.months_after"""

MEASURED_PRICE_SQL = f"""
SELECT CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) / CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE) AS price
FROM ({VOLUME_SQL}) v JOIN ({VALUE_SQL}) w USING (subscription_id, period) WHERE volume > 0 AND value > 0"""
MEASURED_FACTORS_SQL = f"""
SELECT month, days, daily / sum(daily) OVER () AS factor
FROM (SELECT p.month, p.days, coalesce(t.mean_total, 0e0) / p.days AS daily
      FROM ({PROFILE_SQL}) p LEFT JOIN (
        SELECT month(period) AS month, avg(total) AS mean_total
        FROM (SELECT period, CAST(sum(CAST(volume AS DECIMAL(38,10))) AS DOUBLE) AS total FROM ({VOLUME_SQL}) GROUP BY period) GROUP BY month(period)) t
      USING (month))"""
CALIBRATED_ZONE_LOSSES_SQL = f"""
SELECT l.zone, l.period, p.price, d.demand_m3, l.billed_value, d.demand_m3 * p.price AS expected_value,
       d.demand_m3 * p.price - l.billed_value AS loss, l.loss AS assumed_loss
FROM ({losses_sql('zone')}) l, ({MEASURED_PRICE_SQL}) p, (
  SELECT s.zone, f.month, {_rnd(f"population * (1e0 - non_user_pct / 100e0) * {_rnd('factor * 150e0 * 12e0', 0)} * days / 1000e0", -2)} AS demand_m3
  FROM ({summary_sql('zone')}) s, ({MEASURED_FACTORS_SQL}) f) d
WHERE d.zone = l.zone AND d.month = month(l.period)"""

_lpd = f"""(SELECT litres, month, days, {_rnd('factor * litres * 12e0', 0)} AS lpd
FROM (VALUES {', '.join(f'({m}, {d}, {_num(f)})' for m, (d, f) in enumerate(zip(_a.days, _a.factors), start=1))}) f(month, days, factor),
     (SELECT unnest([120e0, 150e0, 180e0]) AS litres))"""
NETWORK_ASSUMPTION_SCENARIOS_SQL = f"""
WITH people AS (SELECT floors, people, (SELECT count(*) FROM ({VALID_SQL})) * floors * people AS residents
                FROM (SELECT unnest([1.5e0, 1.63e0, 2e0]) AS floors), (SELECT unnest([5e0, 5.65e0, 6e0]) AS people)),
scenarios AS (SELECT floors, people, litres, month, {_rnd('residents', -2)} AS population, {_rnd('lpd * residents * days / 1000e0', -2)} AS consumption_m3
              FROM people, {_lpd})
SELECT floors, people, litres, g.period, population, s.consumption_m3, {_pct('g.billed_m3', 's.consumption_m3')} AS pct_billed
FROM ({NETWORK_BILLING_GAP_SQL}) g JOIN scenarios s ON s.month = month(g.period)"""
