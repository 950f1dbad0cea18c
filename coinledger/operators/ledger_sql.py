"""Reference SQL (DuckDB) of the ledger, used to test the Spark operators.

The views are written from the per-row and per-day definitions, with window
ranking for first-wins keys and correlated sums for each day, so they check
the Spark plans (aggregates over structs, running sums of signed flows)
rather than repeat them. They read the raw tables registered as views under
their own names: ``block_headers``, ``block_txs``, ``price_loads``,
``address_tags``, ``run_marks`` and ``recompute_requests``.

Exact arithmetic runs on HUGEINT counts of 10^-8 (amounts, prices) and
10^-16 (USD products); the helpers below round half-up and turn counts back
into decimals of the stored types.
"""

from __future__ import annotations


def units8(x: str) -> str:
    """An 8-place decimal as a HUGEINT count of 10^-8."""
    return f"CAST(({x}) * 100000000 AS HUGEINT)"


def dec8(units: str, dtype: str = "DECIMAL(24,8)") -> str:
    """A HUGEINT count of 10^-8 as a decimal."""
    return f"CAST(CAST(({units}) AS DECIMAL(38,0)) * 0.00000001 AS {dtype})"


def round16to8(units16: str) -> str:
    """Round a count of 10^-16 half-up (away from zero) to a count of 10^-8."""
    return f"(sign({units16}) * ((abs({units16}) + 50000000) // 100000000))"


def ratio12(num: str, den: str) -> str:
    """``num / den`` (same units) rounded half-up to 12 places as DECIMAL(24,12); NULL when den is 0."""
    q = (
        f"(sign({num}) * sign({den}) * "
        f"((2 * abs({num}) * 1000000000000 + abs({den})) // (2 * abs({den}))))"
    )
    return (
        f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.000000000001 AS DECIMAL(24,12)) END"
    )


# Shared views. Each query appends its final SELECT.
LEDGER_VIEWS_SQL = """
WITH
hdr AS (
  SELECT DISTINCT fetch_id, height, block_hash, block_time, n_tx, received_at FROM block_headers),
txpos AS (
  SELECT fetch_id, count(DISTINCT tx_index) AS tx_rows, min(tx_index) AS min_index,
         max(tx_index) AS max_index
  FROM block_txs GROUP BY fetch_id),
fetches AS (
  SELECT h.fetch_id, h.height, h.block_hash,
         to_timestamp(h.block_time) AS block_time,
         DATE '1970-01-01' + CAST(floor(h.block_time / 86400) AS INTEGER) AS day,
         h.n_tx, h.received_at,
         CAST(coalesce(s.tx_rows, 0) AS INTEGER) AS tx_rows,
         coalesce(coalesce(s.tx_rows, 0) = h.n_tx
                  AND (h.n_tx = 0 OR (s.min_index = 0 AND s.max_index = h.n_tx - 1)), false) AS complete
  FROM hdr h LEFT JOIN txpos s USING (fetch_id)),
accepted AS (
  SELECT height, block_hash, block_time, day, fetch_id, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY height ORDER BY received_at, fetch_id) AS rn
        FROM fetches WHERE complete)
  WHERE rn = 1),
valid_loads AS (
  SELECT * FROM price_loads WHERE price_usd IS NOT NULL AND price_usd >= 0),
prices AS (
  SELECT day, price_usd, source
  FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY loaded_at DESC, load_id DESC) AS rn
        FROM valid_loads)
  WHERE rn = 1),
ledger_blocks AS (
  SELECT * FROM accepted WHERE day IN (SELECT day FROM prices)),
unpriced_blocks AS (
  SELECT * FROM accepted WHERE day NOT IN (SELECT day FROM prices)),
dedup_txs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id, tx_index) AS rn FROM block_txs)
  WHERE rn = 1),
btx AS (
  SELECT b.height AS block_height, t.tx_index, t.txid, b.block_time, b.day AS block_day, t.vin, t.vout,
         coalesce(t.vin[1].coinbase IS NOT NULL, false) AS is_coinbase
  FROM dedup_txs t JOIN ledger_blocks b USING (fetch_id)),
ctx AS (
  SELECT *,
    CASE
      WHEN coalesce(len(vin), 0) = 0 THEN 'empty_vin'
      WHEN NOT is_coinbase AND coalesce(list_bool_or(list_transform(vin,
             lambda x: x IS NULL OR x.txid IS NULL OR x.vout IS NULL)), false) THEN 'missing_outpoint'
      WHEN coalesce(list_bool_or(list_transform(vout,
             lambda o: o IS NULL OR o.n IS NULL OR o.value IS NULL)), false) THEN 'missing_field'
      WHEN coalesce(list_bool_or(list_transform(vout, lambda o: o.value < 0)), false) THEN 'negative_value'
    END AS malformed
  FROM btx),
vtx AS (SELECT * FROM ctx WHERE malformed IS NULL),
transactions AS (
  SELECT txid, block_height, tx_index, block_time, is_coinbase
  FROM (SELECT *, row_number() OVER (PARTITION BY txid ORDER BY block_height, tx_index) AS rn FROM vtx)
  WHERE rn = 1),
input_refs AS (
  SELECT spending_txid, block_height, tx_index, CAST(p - 1 AS INTEGER) AS vin,
         x.txid AS spent_txid, x.vout AS spent_vout, spent_at, spent_day
  FROM (SELECT txid AS spending_txid, block_height, tx_index, block_time AS spent_at,
               block_day AS spent_day, unnest(vin) AS x, generate_subscripts(vin, 1) AS p
        FROM vtx WHERE NOT is_coinbase)),
raw_outputs AS (
  SELECT txid, block_height, tx_index, CAST(p - 1 AS INTEGER) AS pos, o.n AS vout,
         o.value AS value_btc, struct_extract(o.scriptPubKey, 'type') AS script_type,
         CASE WHEN coalesce(len(struct_extract(o.scriptPubKey, 'addresses')), 0) > 0
              THEN struct_extract(o.scriptPubKey, 'addresses')[1]
              ELSE struct_extract(o.scriptPubKey, 'address') END AS address,
         block_time, block_day
  FROM (SELECT txid, block_height, tx_index, block_time, block_day,
               unnest(vout) AS o, generate_subscripts(vout, 1) AS p FROM vtx)),
outputs AS (
  SELECT r.txid, r.vout, r.value_btc, r.address, r.block_height, r.tx_index,
         r.block_time AS created_at, r.block_day AS created_day, p.price_usd AS cost_basis_usd
  FROM (SELECT *, row_number() OVER (PARTITION BY txid, vout ORDER BY block_height, tx_index, pos) AS rn
        FROM raw_outputs WHERE script_type IS DISTINCT FROM 'nulldata') r
  JOIN prices p ON p.day = r.block_day
  WHERE r.rn = 1),
matched AS (
  SELECT i.spending_txid, i.block_height, i.tx_index, i.vin, i.spent_txid, i.spent_vout,
         i.spent_at, i.spent_day,
         o.block_height AS out_height, o.value_btc, o.created_at, o.created_day, o.cost_basis_usd,
         o.address,
         coalesce(o.block_height < i.block_height
                  OR (o.block_height = i.block_height AND o.tx_index < i.tx_index), false) AS is_match
  FROM input_refs i LEFT JOIN outputs o ON o.txid = i.spent_txid AND o.vout = i.spent_vout),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY spent_txid, spent_vout
                               ORDER BY block_height, tx_index, vin) AS spend_rank
  FROM matched WHERE is_match),
spends AS (
  SELECT spending_txid, vin, block_height, tx_index, spent_txid, spent_vout, spent_at, spent_day,
         value_btc, created_at, created_day, cost_basis_usd, address
  FROM ranked WHERE spend_rank = 1),
lifecycle AS (
  SELECT o.txid, o.vout, o.value_btc, o.address, o.block_height, o.created_at, o.created_day,
         o.cost_basis_usd, s.spending_txid IS NOT NULL AS is_spent, s.spending_txid AS spent_by_txid,
         s.spent_at, s.spent_day
  FROM outputs o LEFT JOIN spends s ON s.spent_txid = o.txid AND s.spent_vout = o.vout),
days AS (SELECT DISTINCT day FROM ledger_blocks)
"""


def with_views(select: str) -> str:
    """A full reference query: the shared views followed by ``select``."""
    return LEDGER_VIEWS_SQL + select


_V8 = units8("value_btc")
_B8 = units8("cost_basis_usd")

# Per-day sums by definition: correlated over all outputs and spends of the ledger.
DAY_SUMS_SQL = f"""
, day_sums AS (
  SELECT d.day, p.price_usd, {units8('p.price_usd')} AS p8,
    coalesce((SELECT sum({_V8}) FROM outputs o WHERE o.created_day <= d.day), 0)
      - coalesce((SELECT sum({_V8}) FROM spends s WHERE s.spent_day <= d.day), 0) AS supply8,
    coalesce((SELECT sum({units8('o.value_btc')} * {units8('o.cost_basis_usd')}) FROM lifecycle o
              WHERE o.created_day <= d.day AND NOT coalesce(o.spent_day <= d.day, false)), 0) AS realized16,
    coalesce((SELECT sum({_V8}) FROM spends s WHERE s.spent_day = d.day), 0) AS spent8,
    coalesce((SELECT sum({_V8} * {_B8}) FROM spends s WHERE s.spent_day = d.day), 0) AS basis16,
    coalesce((SELECT sum({_V8} * greatest(s.spent_day - s.created_day, 0)) FROM spends s
              WHERE s.spent_day = d.day), 0) AS cdd8
  FROM days d JOIN prices p USING (day))
"""

DAILY_METRICS_SELECT = f"""
SELECT day,
  price_usd AS spot_price_usd,
  {dec8('supply8')} AS circulating_supply_btc,
  {dec8(round16to8('supply8 * p8'), 'DECIMAL(30,8)')} AS market_cap_usd,
  {dec8(round16to8('realized16'), 'DECIMAL(30,8)')} AS realized_cap_usd,
  {ratio12('supply8 * p8', 'realized16')} AS mvrv,
  {ratio12('supply8 * p8 - realized16', 'supply8 * p8')} AS nupl,
  {ratio12('spent8 * p8', 'basis16')} AS sopr,
  {dec8('cdd8', 'DECIMAL(30,8)')} AS cdd
FROM day_sums
"""

DAILY_METRICS_SQL = with_views(DAY_SUMS_SQL + DAILY_METRICS_SELECT)

# ------------------------------------------------------------------ feed

BLOCK_FEED_READ_SQL = with_views("SELECT * FROM fetches")

TRUNCATED_FETCHES_SQL = with_views(
    "SELECT fetch_id, height, block_hash, n_tx, tx_rows, received_at FROM fetches WHERE NOT complete"
)

ACCEPTED_BLOCKS_SQL = with_views("SELECT * FROM accepted")

REPEATED_FETCHES_SQL = with_views("""
SELECT f.fetch_id, f.height, f.block_hash, f.received_at
FROM fetches f JOIN accepted a ON a.height = f.height
WHERE f.complete AND f.fetch_id <> a.fetch_id AND f.block_hash = a.block_hash
""")

REORG_CONFLICTS_SQL = with_views("""
SELECT f.height, a.block_hash AS stored_hash, f.block_hash AS incoming_hash, f.fetch_id, f.received_at
FROM fetches f JOIN accepted a ON a.height = f.height
WHERE f.complete AND f.block_hash <> a.block_hash
""")

HEIGHT_GAPS_SQL = with_views("""
, missing AS (
  SELECT h FROM range(0, (SELECT coalesce(max(height) + 1, 0) FROM accepted)) t(h)
  WHERE h NOT IN (SELECT height FROM accepted))
SELECT CAST(min(h) AS INTEGER) AS first_missing, CAST(max(h) AS INTEGER) AS last_missing,
       CAST(count(*) AS INTEGER) AS missing
FROM (SELECT h, h - row_number() OVER (ORDER BY h) AS grp FROM missing)
GROUP BY grp
""")

LATE_BLOCKS_SQL = with_views("""
SELECT * FROM (
  SELECT b.height, b.day, b.received_at,
         (SELECT max(o.day) FROM accepted o WHERE o.received_at < b.received_at) AS latest_day_before
  FROM accepted b)
WHERE latest_day_before > day
""")

RESUME_CHECK_SQL = with_views("""
, source AS (
  SELECT height, block_hash AS source_hash FROM (
    SELECT *, row_number() OVER (PARTITION BY height ORDER BY received_at DESC, fetch_id DESC) AS rn
    FROM fetches WHERE complete) WHERE rn = 1)
SELECT m.parser_name, m.last_processed_height AS height,
  CASE WHEN m.last_processed_height < 0 THEN NULL ELSE a.block_hash END AS stored_hash,
  CASE WHEN m.last_processed_height < 0 THEN NULL ELSE s.source_hash END AS source_hash,
  CASE WHEN m.last_processed_height < 0 THEN 'skipped'
       WHEN a.block_hash IS NULL THEN 'block_missing'
       WHEN s.source_hash IS NULL OR s.source_hash <> a.block_hash THEN 'hash_mismatch'
       ELSE 'ok' END AS status
FROM run_marks m
LEFT JOIN accepted a ON a.height = m.last_processed_height
LEFT JOIN source s ON s.height = m.last_processed_height
""")

PENDING_BLOCKS_SQL = with_views("""
, bounds AS (
  SELECT parser_name, greatest(last_processed_height + 1, 0) AS lo,
         (SELECT max(height) FROM fetches WHERE complete) AS hi
  FROM run_marks)
SELECT parser_name, CAST(lo AS INTEGER) AS lo, CAST(hi AS INTEGER) AS hi,
       (SELECT count(*) FROM accepted a WHERE a.height BETWEEN b.lo AND b.hi) AS pending
FROM bounds b
""")

# ---------------------------------------------------------------- prices

PRICE_QUARANTINE_SQL = """
SELECT load_id, day, source, loaded_at,
       CASE WHEN price_usd IS NULL THEN 'null_price' ELSE 'negative_price' END AS reason
FROM price_loads WHERE price_usd IS NULL OR price_usd < 0
"""

PRICE_CORRECTIONS_SQL = with_views("""
SELECT v.day,
  (SELECT price_usd FROM valid_loads f WHERE f.day = v.day ORDER BY loaded_at, load_id LIMIT 1) AS first_price,
  (SELECT price_usd FROM prices p WHERE p.day = v.day) AS final_price,
  count(*) AS valid_loads
FROM valid_loads v GROUP BY v.day HAVING count(DISTINCT price_usd) >= 2
""")

PRICE_LOAD_SQL = with_views("SELECT day, price_usd, source FROM prices")

MISSING_PRICES_SQL = with_views("""
SELECT day, min(height) AS first_height, count(*) AS blocks FROM unpriced_blocks GROUP BY day
""")

# ---------------------------------------------------------------- ledger

MALFORMED_TRANSACTIONS_SQL = with_views(
    "SELECT block_height AS height, tx_index, txid, malformed AS reason FROM ctx WHERE malformed IS NOT NULL"
)

LEDGER_TRANSACTIONS_SQL = with_views("SELECT * FROM transactions")

INPUT_REFS_SQL = with_views("SELECT * FROM input_refs")

RAW_OUTPUTS_SQL = with_views(
    "SELECT txid, block_height, tx_index, pos, vout, value_btc, script_type, address FROM raw_outputs"
)

SPENDABLE_OUTPUTS_SQL = with_views("SELECT * FROM outputs")

RESOLVE_SPENDS_SQL = with_views("""
SELECT spending_txid, vin, block_height, tx_index, spent_txid, spent_vout, spent_at, spent_day,
       value_btc, created_at, created_day, cost_basis_usd
FROM spends
""")

OUTPUT_LIFECYCLE_SQL = with_views("SELECT * FROM lifecycle")

OUTPOINT_LOOKUP_SQL = with_views("""
SELECT k.spent_txid AS txid, k.spent_vout AS vout, o.txid IS NOT NULL AS found,
       o.value_btc, o.created_at, o.created_day, o.cost_basis_usd
FROM (SELECT DISTINCT spent_txid, spent_vout FROM input_refs) k
LEFT JOIN outputs o ON o.txid = k.spent_txid AND o.vout = k.spent_vout
""")

VALUED_SPENDS_SQL = with_views(f"""
SELECT s.spent_txid, s.spent_vout, s.spending_txid, s.vin, s.spent_day, s.value_btc, s.cost_basis_usd,
       p.price_usd AS spend_price_usd,
       {dec8(round16to8(units8('s.value_btc') + ' * ' + units8('p.price_usd')), 'DECIMAL(30,8)')}
         AS realized_value_usd,
       {dec8(round16to8(units8('s.value_btc') + ' * ' + units8('s.cost_basis_usd')), 'DECIMAL(30,8)')}
         AS basis_value_usd
FROM spends s JOIN prices p ON p.day = s.spent_day
""")

UTXO_SNAPSHOT_SQL = with_views("""
SELECT txid, vout, value_btc, address, created_day, cost_basis_usd FROM lifecycle
WHERE created_day <= (SELECT max(day) FROM ledger_blocks)
  AND NOT coalesce(spent_day <= (SELECT max(day) FROM ledger_blocks), false)
""")

UNKNOWN_SPENDS_SQL = with_views("""
SELECT spending_txid, block_height, tx_index, vin, spent_txid, spent_vout,
       spent_txid || ':' || CAST(spent_vout AS VARCHAR) AS outpoint
FROM matched WHERE NOT is_match
""")

DOUBLE_SPENDS_SQL = with_views("""
SELECT r.spending_txid, r.block_height, r.tx_index, r.vin, r.spent_txid, r.spent_vout,
       s.spending_txid AS first_spending_txid
FROM ranked r JOIN spends s ON s.spent_txid = r.spent_txid AND s.spent_vout = r.spent_vout
WHERE r.spend_rank > 1
""")

BACKDATED_SPENDS_SQL = with_views("""
SELECT spent_txid, spent_vout, spending_txid, created_day, spent_day, value_btc
FROM spends WHERE spent_day < created_day
""")

DUPLICATE_TRANSACTIONS_SQL = with_views("""
SELECT txid, occurrences, first_height, first_tx_index, is_coinbase FROM (
  SELECT txid, CAST(count(*) OVER (PARTITION BY txid) AS INTEGER) AS occurrences,
         block_height AS first_height, tx_index AS first_tx_index, is_coinbase,
         row_number() OVER (PARTITION BY txid ORDER BY block_height, tx_index) AS rn
  FROM ctx)
WHERE rn = 1 AND occurrences >= 2
""")

LEDGER_QUARANTINE_SQL = with_views("""
SELECT b.height, t.tx_index, t.txid, CAST(NULL AS INTEGER) AS vin, 'missing_price' AS reason
FROM dedup_txs t JOIN unpriced_blocks b USING (fetch_id)
UNION ALL
SELECT block_height, tx_index, txid, NULL, 'malformed' FROM ctx WHERE malformed IS NOT NULL
UNION ALL
SELECT block_height, tx_index, spending_txid, vin, 'unknown_spend' FROM matched WHERE NOT is_match
UNION ALL
SELECT block_height, tx_index, spending_txid, vin, 'double_spend' FROM ranked WHERE spend_rank > 1
""")

# --------------------------------------------------------------- metrics

BLOCK_DAYS_SQL = with_views("SELECT day FROM days")

CHAIN_BOUNDS_SQL = with_views("""
SELECT min(day) AS first_day, max(day) AS last_day, min(height) AS first_height, max(height) AS last_height
FROM ledger_blocks
""")

CIRCULATING_SUPPLY_SQL = with_views(DAY_SUMS_SQL + f"""
SELECT day, {dec8('supply8')} AS circulating_supply_btc FROM day_sums
""")

REALIZED_CAP_SQL = with_views(DAY_SUMS_SQL + f"""
SELECT day, {dec8(round16to8('realized16'), 'DECIMAL(30,8)')} AS realized_cap_usd FROM day_sums
""")

SPENT_VALUE_SQL = with_views(DAY_SUMS_SQL + f"""
SELECT day, {dec8(round16to8('spent8 * p8'), 'DECIMAL(30,8)')} AS realized_value_usd,
       {dec8(round16to8('basis16'), 'DECIMAL(30,8)')} AS original_basis_usd
FROM day_sums
""")

COIN_DAYS_DESTROYED_SQL = with_views(DAY_SUMS_SQL + f"""
SELECT day, {dec8('cdd8', 'DECIMAL(30,8)')} AS cdd FROM day_sums
""")

UTXO_SET_SIZE_SQL = with_views("""
SELECT d.day, count(o.txid) AS utxo_count, CAST(coalesce(sum(o.value_btc), 0) AS DECIMAL(24,8)) AS utxo_value_btc
FROM days d LEFT JOIN lifecycle o
  ON o.created_day <= d.day AND NOT coalesce(o.spent_day <= d.day, false)
GROUP BY d.day
""")

PROFIT_SUPPLY_SQL = with_views(f"""
, alive AS (
  SELECT d.day, {units8('p.price_usd')} - {_B8} AS gain, {_V8} AS coins
  FROM days d JOIN prices p USING (day)
  LEFT JOIN lifecycle l ON l.created_day <= d.day AND (l.spent_day IS NULL OR l.spent_day > d.day))
SELECT day,
  {dec8('coalesce(sum(coins) FILTER (gain > 0), 0)')} AS profit_btc,
  {dec8('coalesce(sum(coins) FILTER (gain < 0), 0)')} AS loss_btc,
  {dec8('coalesce(sum(coins) FILTER (gain = 0), 0)')} AS even_btc,
  {dec8(round16to8('coalesce(sum(coins * gain) FILTER (gain > 0), 0)::HUGEINT'), 'DECIMAL(30,8)')} AS unrealized_profit_usd,
  {dec8(round16to8('coalesce(sum(-coins * gain) FILTER (gain < 0), 0)::HUGEINT'), 'DECIMAL(30,8)')} AS unrealized_loss_usd
FROM alive GROUP BY day""")

_MADE16 = f"({_V8} * ({units8('p.price_usd')} - {_B8}))"
MARKET_SIGNALS_SQL = with_views(DAY_SUMS_SQL + f"""
, metrics AS ({DAILY_METRICS_SELECT}),
minted AS (
  SELECT b.day, sum(o.value_btc) AS coins FROM transactions t JOIN ledger_blocks b ON b.height = t.block_height
  JOIN outputs o USING (txid) WHERE t.is_coinbase GROUP BY b.day),
issuance AS (
  SELECT m.day, CAST(coalesce(coins, 0) AS DOUBLE) * spot_price_usd AS usd FROM metrics m LEFT JOIN minted USING (day)),
results AS (
  SELECT s.spent_day AS day, sum(greatest({_MADE16}, 0))::HUGEINT AS profit, sum(greatest(-{_MADE16}, 0))::HUGEINT AS loss
  FROM spends s JOIN prices p ON p.day = s.spent_day GROUP BY s.spent_day),
ages AS (
  SELECT d.day, (SELECT coalesce(sum(cdd), 0)::DOUBLE FROM metrics m WHERE m.day <= d.day) AS destroyed,
    (SELECT coalesce(sum(value_btc * (d.day - created_day)), 0)::DOUBLE FROM lifecycle l
     WHERE l.created_day <= d.day AND (l.spent_day IS NULL OR l.spent_day > d.day)) AS waiting
  FROM days d)
SELECT m.day,
  (market_cap_usd - realized_cap_usd)::DOUBLE
    / nullif((SELECT stddev_pop(x.market_cap_usd::DOUBLE) FROM metrics x WHERE x.day <= m.day), 0) AS mvrv_z,
  (SELECT usd FROM issuance i WHERE i.day = m.day)
    / nullif((SELECT avg(usd) FROM issuance i WHERE i.day BETWEEN m.day - 364 AND m.day), 0) AS puell_multiple,
  destroyed / nullif(destroyed + waiting, 0) AS liveliness,
  {dec8(round16to8('coalesce(profit, 0)'), 'DECIMAL(30,8)')} AS realized_profit_usd,
  {dec8(round16to8('coalesce(loss, 0)'), 'DECIMAL(30,8)')} AS realized_loss_usd
FROM metrics m JOIN ages USING (day) LEFT JOIN results USING (day)""")

DAILY_FEES_SQL = with_views(f"""
, balances AS (
  SELECT t.block_height,
    (SELECT count(*) FROM input_refs i WHERE i.block_height = t.block_height AND i.tx_index = t.tx_index) AS inputs,
    (SELECT count(*) FROM spends s WHERE s.block_height = t.block_height AND s.tx_index = t.tx_index) AS resolved,
    (SELECT coalesce(sum({_V8}), 0) FROM spends s WHERE s.block_height = t.block_height AND s.tx_index = t.tx_index)
    - (SELECT coalesce(sum({_V8}), 0) FROM raw_outputs o WHERE o.block_height = t.block_height AND o.tx_index = t.tx_index) AS fee
  FROM transactions t WHERE NOT t.is_coinbase),
sums AS (
  SELECT b.day, count(*) FILTER (inputs = resolved AND fee >= 0) AS balanced_txs,
    count(*) FILTER (NOT (inputs = resolved AND fee >= 0)) AS unbalanced_txs,
    coalesce(sum(fee) FILTER (inputs = resolved AND fee >= 0), 0)::HUGEINT AS fees
  FROM ledger_blocks b LEFT JOIN balances x ON x.block_height = b.height GROUP BY b.day)
SELECT day, balanced_txs, unbalanced_txs, {dec8('fees')} AS fee_btc,
  {dec8(round16to8(f"(fees * {units8('price_usd')})"), 'DECIMAL(30,8)')} AS fee_usd
FROM sums JOIN prices USING (day)""")

CUSTOM_COHORTS_SQL = with_views(f"""
, miners AS (
  SELECT DISTINCT o.address FROM outputs o JOIN transactions t USING (txid) WHERE t.is_coinbase AND o.address IS NOT NULL),
kinds AS (SELECT unnest(['miner', 'other']) AS cohort),
held AS (
  SELECT *, CASE WHEN address IN (SELECT address FROM miners) THEN 'miner' ELSE 'other' END AS cohort FROM lifecycle)
SELECT 'miner' AS module, d.day, k.cohort, {dec8(f'coalesce(sum({_V8}), 0)', 'DECIMAL(30,8)')} AS value
FROM days d CROSS JOIN kinds k
LEFT JOIN held h ON h.cohort = k.cohort AND h.created_day <= d.day AND (h.spent_day IS NULL OR h.spent_day > d.day)
GROUP BY d.day, k.cohort""")

COINBASE_ISSUANCE_SQL = with_views("""
, cb AS (SELECT t.txid, b.day FROM transactions t JOIN ledger_blocks b ON b.height = t.block_height
         WHERE t.is_coinbase)
SELECT d.day,
  (SELECT count(*) FROM cb WHERE cb.day = d.day) AS coinbase_txs,
  CAST(coalesce((SELECT sum(o.value_btc) FROM outputs o JOIN cb ON cb.txid = o.txid WHERE cb.day = d.day), 0)
       AS DECIMAL(24,8)) AS issued_btc
FROM days d
""")

# ------------------------------------------------------------- addresses

COHORTS_VIEW_SQL = r"""
, tags AS (
  SELECT address, lower(regexp_replace(cohort, '^\s+|\s+$', '', 'g')) AS cohort, tag_source, tagged_at
  FROM address_tags),
cohorts AS (
  SELECT address, cohort, tag_source, tagged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY tagged_at DESC, cohort, tag_source) AS rn
    FROM tags WHERE cohort IS NOT NULL AND cohort <> '')
  WHERE rn = 1),
labelled AS (
  SELECT l.*, coalesce(c.cohort, 'untagged') AS cohort FROM lifecycle l
  LEFT JOIN cohorts c ON c.address = l.address),
snapshots AS (
  SELECT d.day, o.* FROM days d JOIN labelled o
    ON o.created_day <= d.day AND NOT coalesce(o.spent_day <= d.day, false))
"""

ADDRESS_COHORTS_SQL = with_views(COHORTS_VIEW_SQL + "SELECT * FROM cohorts")

COHORT_METRICS_SQL = with_views(COHORTS_VIEW_SQL + """
SELECT day, cohort, CAST(sum(value_btc) AS DECIMAL(30,8)) AS value FROM snapshots GROUP BY day, cohort
""")

COHORT_REALIZED_CAP_SQL = with_views(COHORTS_VIEW_SQL + f"""
SELECT day, cohort,
  {dec8(round16to8('sum(' + units8('value_btc') + ' * ' + units8('cost_basis_usd') + ')'), 'DECIMAL(30,8)')}
    AS realized_cap_usd
FROM snapshots GROUP BY day, cohort
""")

COHORT_FLOWS_SQL = with_views(COHORTS_VIEW_SQL + """
, flows AS (
  SELECT created_day AS day, cohort, value_btc AS r, 0::DECIMAL(24,8) AS s FROM labelled
  UNION ALL
  SELECT spent_day, cohort, 0::DECIMAL(24,8), value_btc FROM labelled WHERE spent_day IS NOT NULL)
SELECT day, cohort, CAST(sum(r) AS DECIMAL(24,8)) AS received_btc, CAST(sum(s) AS DECIMAL(24,8)) AS sent_btc
FROM flows GROUP BY day, cohort
""")

_LAST_DAY = "(SELECT max(day) FROM ledger_blocks)"

ADDRESS_BALANCES_VIEW_SQL = f"""
, balances AS (
  SELECT address,
    count(*) FILTER (WHERE created_day <= {_LAST_DAY} AND NOT coalesce(spent_day <= {_LAST_DAY}, false))
      AS utxo_count,
    CAST(sum(value_btc) FILTER (WHERE created_day <= {_LAST_DAY}
      AND NOT coalesce(spent_day <= {_LAST_DAY}, false)) AS DECIMAL(24,8)) AS balance_btc,
    {dec8(round16to8('coalesce(sum(' + units8('value_btc') + ' * ' + units8('cost_basis_usd') +
        f') FILTER (WHERE created_day <= {_LAST_DAY} AND NOT coalesce(spent_day <= {_LAST_DAY}, false)), 0)'),
        'DECIMAL(30,8)')} AS realized_value_usd,
    min(created_day) AS first_seen_day
  FROM lifecycle WHERE address IS NOT NULL GROUP BY address)
"""

ADDRESS_BALANCES_SQL = with_views(ADDRESS_BALANCES_VIEW_SQL + "SELECT * FROM balances WHERE utxo_count > 0")

LARGE_TRANSFERS_SQL = with_views(COHORTS_VIEW_SQL + f"""
, senders AS (SELECT DISTINCT spending_txid AS txid, address FROM spends WHERE address IS NOT NULL),
moved AS (
  SELECT o.txid, o.address, o.value_btc FROM outputs o
  WHERE NOT EXISTS (SELECT 1 FROM senders s WHERE s.txid = o.txid AND s.address = o.address)),
amounts AS (
  SELECT t.txid, t.block_height, b.day, coalesce((SELECT sum({_V8}) FROM moved m WHERE m.txid = t.txid), 0)::HUGEINT AS coins
  FROM transactions t JOIN ledger_blocks b ON b.height = t.block_height WHERE NOT t.is_coinbase),
valued AS (
  SELECT a.*, {dec8(round16to8(f"(coins * {units8('price_usd')})"), 'DECIMAL(30,8)')} AS value_usd FROM amounts a JOIN prices USING (day))
SELECT txid, block_height, day, {dec8('coins')} AS moved_btc, value_usd,
  coalesce((SELECT list_sort(list(DISTINCT c.cohort)) FROM senders s JOIN cohorts c USING (address) WHERE s.txid = v.txid), []) AS sender_cohorts,
  coalesce((SELECT list_sort(list(DISTINCT c.cohort)) FROM moved m JOIN cohorts c USING (address) WHERE m.txid = v.txid), []) AS receiver_cohorts
FROM valued v WHERE value_usd >= 1000000""")

BALANCE_BANDS_SQL = with_views("""
, balances AS (
  SELECT d.day, l.address, sum(l.value_btc) AS balance FROM days d
  JOIN lifecycle l ON l.created_day <= d.day AND (l.spent_day IS NULL OR l.spent_day > d.day)
  WHERE l.address IS NOT NULL GROUP BY ALL),
powers AS (SELECT CAST(concat('1', repeat('0', CAST(k AS INTEGER))) AS DECIMAL(30,0)) * 0.00000001 AS low FROM range(0, 20) t(k))
SELECT day, CAST(low AS DECIMAL(24,8)) AS band_btc, count(*) AS addresses, CAST(sum(balance) AS DECIMAL(24,8)) AS balance_btc
FROM balances JOIN powers ON balance >= low AND balance < 10 * low GROUP BY day, low""")

TOP_ADDRESSES_SQL = with_views(COHORTS_VIEW_SQL + ADDRESS_BALANCES_VIEW_SQL + """
SELECT CAST(row_number() OVER (ORDER BY b.balance_btc DESC, b.address) AS INTEGER) AS rank,
       b.address, b.balance_btc, b.utxo_count, c.cohort
FROM (SELECT * FROM balances WHERE utxo_count > 0 ORDER BY balance_btc DESC, address LIMIT 100) b
LEFT JOIN cohorts c ON c.address = b.address
""")

ADDRESS_ACTIVITY_DAILY_SQL = with_views("""
, acts AS (
  SELECT address, created_day AS day, 1 AS ro, value_btc AS rv, 0 AS so, 0::DECIMAL(24,8) AS sv
  FROM lifecycle WHERE address IS NOT NULL
  UNION ALL
  SELECT address, spent_day, 0, 0::DECIMAL(24,8), 1, value_btc
  FROM lifecycle WHERE address IS NOT NULL AND spent_day IS NOT NULL)
SELECT address, day, sum(ro) AS outputs_received, CAST(sum(rv) AS DECIMAL(24,8)) AS received_btc,
       sum(so) AS outputs_spent, CAST(sum(sv) AS DECIMAL(24,8)) AS sent_btc
FROM acts GROUP BY address, day
""")

ACTIVE_ADDRESSES_DAILY_SQL = with_views("""
, roles AS (
  SELECT created_day AS day, address, true AS recv FROM lifecycle WHERE address IS NOT NULL
  UNION ALL
  SELECT spent_day, address, false FROM lifecycle WHERE address IS NOT NULL AND spent_day IS NOT NULL)
SELECT d.day,
  count(DISTINCT r.address) FILTER (WHERE r.recv) AS receiving,
  count(DISTINCT r.address) FILTER (WHERE NOT r.recv) AS sending,
  count(DISTINCT r.address) AS active
FROM days d LEFT JOIN roles r ON r.day = d.day
GROUP BY d.day
""")

# ------------------------------------------------------------------ jobs

LEDGER_INGEST_SQL = with_views("""
SELECT b.height, b.block_hash, b.block_time, b.day,
  (SELECT n_tx FROM fetches f WHERE f.fetch_id = b.fetch_id) AS tx_count,
  CAST((SELECT count(*) FROM outputs o WHERE o.block_height = b.height) AS INTEGER) AS output_count,
  CAST((SELECT count(*) FROM spends s WHERE s.block_height = b.height) AS INTEGER) AS spend_count,
  CAST((SELECT count(*) FROM ctx WHERE ctx.block_height = b.height AND malformed IS NOT NULL)
     + (SELECT count(*) FROM matched m WHERE m.block_height = b.height AND NOT m.is_match)
     + (SELECT count(*) FROM ranked r WHERE r.block_height = b.height AND r.spend_rank > 1) AS INTEGER)
    AS rejected_count
FROM ledger_blocks b
""")

RANGE_SYNC_SQL = DAILY_METRICS_SQL

PROGRESS_MARKS_SQL = with_views("""
, named AS (
  SELECT parser_name, last_processed_height, last_aggregated_day FROM run_marks
  UNION ALL
  SELECT 'main', -1, NULL WHERE NOT EXISTS (SELECT 1 FROM run_marks WHERE parser_name = 'main'))
SELECT parser_name,
  CASE WHEN parser_name = 'main'
       THEN greatest(last_processed_height, coalesce((SELECT max(height) FROM ledger_blocks), -1))
       ELSE last_processed_height END AS last_processed_height,
  CASE WHEN parser_name = 'main' THEN (SELECT max(day) FROM ledger_blocks) ELSE last_aggregated_day END
    AS last_aggregated_day
FROM named
""")

LEDGER_STATUS_SQL = with_views("""
SELECT parser_name, last_processed_height, last_aggregated_day,
       (SELECT max(day) FROM ledger_blocks) AS latest_metric_day
FROM run_marks
""")
