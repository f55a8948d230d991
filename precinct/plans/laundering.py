"""Laundering-pattern files to typed transactions, loads and analytics.

Pattern files are text: an optional comment header, then blocks opened by
``BEGIN LAUNDERING ATTEMPT - <label>`` and closed by ``END LAUNDERING ATTEMPT - <label>``,
holding one comma-separated transaction per line. The input is a line table
``(source_file, line_no, value)``, as :func:`precinct.sources.tables.scan_text_lines`
produces from raw files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions import dates as D
from precinct.operators import ordered, profile
from precinct.operators.components import connected_components
from precinct.sources import tables as T
from precinct.storage import loaded_from, replace_table, write_checkpoint

# Transaction fields in file order.
FIELDS = ["Timestamp", "From_ID", "From_Account", "To_ID", "To_Account", "Amount", "Currency",
          "Converted_Amount", "Converted_Currency", "Transaction_Type", "Flag"]
AMOUNT_FIELDS = ("Amount", "Converted_Amount")
BEGIN_MARK = "BEGIN LAUNDERING ATTEMPT"
END_MARK = "END LAUNDERING ATTEMPT"
# Timestamp shape at the start of the first field: yyyy/MM/dd HH:mm.
TIMESTAMP_SHAPE = r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}"
TABLE = "precinct_warehouse.laundering_transactions"

_DECIMAL = r"^\s*[-+]?(\d+\.?\d*|\.\d+)\s*$"


def to_amount(text: Column) -> Column:
    """Decimal text to double; null when the text is not a plain decimal number."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def split_fields(line: Column, label: Column | None = None) -> list[Column]:
    """The eleven positional fields of a transaction line; missing fields are null."""
    parts = F.split(line, ",", -1)
    cols = []
    for i, name in enumerate(FIELDS):
        v = F.get(parts, i)
        cols.append((to_amount(v) if name in AMOUNT_FIELDS else v).alias(name))
    if label is not None:
        cols.append(label.alias("Suspicious_Type"))
    return cols


def pattern_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pattern-file line table of ``base_dir``."""
    return T.read_table(spark, base_dir, "pattern_lines").select("source_file", "line_no", "value")


def with_headers(lines: DataFrame) -> DataFrame:
    """``lines`` with ``header``, whose ``label`` is that of the last BEGIN line so far; null before a file's first one.

    The label is the text after the header's first ``" - "`` up to the next one, kept verbatim.
    """
    v = F.col("value")
    setter = F.when(v.contains(BEGIN_MARK), F.struct(F.get(F.split(v, " - ", -1), 1).alias("label")))
    return ordered.forward_fill(lines.withColumn("_set", setter), ["source_file"], "line_no", "_set", "header").drop("_set")


def labelled_transactions(lines: DataFrame) -> DataFrame:
    """The transactions among lines that have a ``header``, with its label."""
    v = F.col("value")
    kept = lines.where(~v.contains(BEGIN_MARK) & ~v.contains(END_MARK))
    fields = kept.select(*split_fields(v, F.col("header.label")))
    return fields.where(F.col("Timestamp").rlike("^" + TIMESTAMP_SHAPE))


def label_blocks(lines: DataFrame) -> DataFrame:
    """Transactions labelled with the last BEGIN header of their file (END does not clear it)."""
    return labelled_transactions(with_headers(lines))


def label_blocks_strict(lines: DataFrame) -> DataFrame:
    """Only lines inside BEGIN/END blocks, stripped, become labelled transactions."""
    s = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    begin = s.startswith(BEGIN_MARK + " -")
    end = s.startswith(END_MARK)
    label = F.regexp_replace(F.substring(s, len(BEGIN_MARK) + 3, 1 << 30), r"^\s+|\s+$", "")
    setter = F.when(begin, F.struct(F.lit(True).alias("open"), label.alias("label"))).when(
        end, F.struct(F.lit(False).alias("open"), F.lit(None).cast("string").alias("label")))
    marked = lines.withColumn("_s", s).withColumn("_set", setter)
    filled = ordered.forward_fill(marked, ["source_file"], "line_no", "_set", "_state")
    kept = filled.where(F.col("_set").isNull() & (F.col("_s") != "") & F.coalesce(F.col("_state.open"), F.lit(False)))
    return kept.select(*split_fields(F.col("_s"), F.col("_state.label")))


def unlabelled(lines: DataFrame) -> DataFrame:
    """Transaction fields of every line whose first field contains a timestamp anywhere."""
    fields = lines.select(*split_fields(F.col("value")))
    return fields.where(F.col("Timestamp").rlike(TIMESTAMP_SHAPE))


def laundering_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled transactions of the pattern files (not yet loaded)."""
    return label_blocks(pattern_lines(spark, base_dir))


def laundering_load(spark: SparkSession, base_dir: str, table: str = TABLE) -> DataFrame:
    """Parse pattern files and replace the warehouse transaction table with the rows."""
    replace_table(laundering_rows(spark, base_dir), table, source=base_dir)
    return spark.table(table)


def load_pattern_files(spark: SparkSession, folder: str, table: str = TABLE) -> DataFrame:
    """Read a folder of raw pattern files and replace the warehouse transaction table with their rows."""
    replace_table(label_blocks(T.scan_text_lines(spark, folder, any_line_end=True, full_paths=True)), table, source=folder)
    return spark.table(table)


def attempt_summary(lines: DataFrame) -> DataFrame:
    """One row per BEGIN line: its label, transactions, accounts, time span and amounts.

    An attempt holds the transaction lines after its BEGIN line, up to the next BEGIN or END
    line or the file's end. An account with a null part is not counted.

    Each table of one row per attempt is written before they join, so no task sorts
    transactions for one of them while it holds the groups of another.
    """
    v = F.col("value")
    begin = v.contains(BEGIN_MARK)
    marked = lines.withColumn("_set", F.when(begin, F.col("line_no")))
    filled = write_checkpoint(ordered.forward_fill(marked, ["source_file"], "line_no", "_set", "begin_line")
                              .where("begin_line IS NOT NULL").drop("_set"), "attempt_lines")
    keys = ["source_file", "begin_line"]
    attempts = filled.where(begin).select(*keys, F.get(F.split(v, " - ", -1), 1).alias("Suspicious_Type"))
    ends = write_checkpoint(filled.where(v.contains(END_MARK) & ~begin).groupBy(*keys).agg(F.min("line_no").alias("_end")), "attempt_ends")

    inside = filled.where(~begin).join(ends, keys, "left").where("_end IS NULL OR line_no < _end")
    rows = enrich_times(inside.select(*keys, *split_fields(v)).where(F.col("Timestamp").rlike("^" + TIMESTAMP_SHAPE)))
    rows = write_checkpoint(rows.select(*keys, "From_ID", "From_Account", "To_ID", "To_Account", "Currency", "Amount", "event_time"), "attempt_rows")
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.when(F.col(f"{side}_ID").isNotNull() & F.col(f"{side}_Account").isNotNull(),
                      F.struct(F.col(f"{side}_ID").alias("bank"), F.col(f"{side}_Account").alias("account"))).alias("held"))
                      for side in ("From", "To")))
    by_side = rows.select(*keys, "event_time", F.explode(sides).alias("a")).select(*keys, "event_time", "a.*")
    facts = by_side.groupBy(*keys, "side", "held").agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("low"), F.max("event_time").alias("high"))
    facts = facts.groupBy(*keys).agg(
        F.sum(F.when(F.col("side") == "From", F.col("n"))).alias("transactions"),
        F.count(F.when(F.col("side") == "From", F.col("held"))).alias("senders"),
        F.count(F.when(F.col("side") == "To", F.col("held"))).alias("receivers"),
        F.count_distinct("held").alias("accounts"), F.min("low").alias("first_time"), F.max("high").alias("last_time"))
    amounts = (rows.where("Currency IS NOT NULL").groupBy(*keys, "Currency").agg(F.sum("Amount").alias("total")).groupBy(*keys)
               .agg(F.map_from_entries(F.collect_list(F.struct("Currency", "total"))).alias("amounts")))
    out = attempts.join(ends, keys, "left")
    for name, table in (("attempt_facts", facts), ("attempt_amounts", amounts)):
        out = out.join(write_checkpoint(table, name), keys, "left")
    return out.select(*keys, "Suspicious_Type", F.col("_end").isNotNull().alias("closed"),
                      *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("transactions", "senders", "receivers", "accounts")),
                      "first_time", "last_time", F.coalesce("amounts", F.create_map().cast("map<string,double>")).alias("amounts"))


def laundering_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A summary of every laundering attempt of the pattern files."""
    return attempt_summary(pattern_lines(spark, base_dir))


def linked_accounts(rows: DataFrame) -> DataFrame:
    """Accounts that transfers connect over any number of steps, each with its group and activity.

    Transfers are reduced to distinct links before groups are sought, so a busy pair or
    account costs no more than a quiet one.
    """
    def account(side: str) -> Column:
        return F.struct(F.col(f"{side}_ID").alias("bank"), F.col(f"{side}_Account").alias("account"))

    whole = rows.dropna(subset=["From_ID", "From_Account", "To_ID", "To_Account"])
    links = write_checkpoint(whole.groupBy(account("From").alias("a"), account("To").alias("b")).agg(F.count(F.lit(1)).alias("n")), "account_links")
    ends = F.array(F.struct(F.col("a").alias("node"), F.col("n").alias("sent"), F.lit(0).cast("long").alias("received")),
                   F.struct(F.col("b").alias("node"), F.lit(0).cast("long").alias("sent"), F.col("n").alias("received")))
    accounts = links.select(F.explode(ends).alias("e")).groupBy("e.node").agg(F.sum("e.sent").alias("sent"), F.sum("e.received").alias("received"))
    grouped = accounts.join(connected_components(links.select("a", "b")), "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = grouped.groupBy("root").agg(F.count(F.lit(1)).alias("accounts_in_group"), F.sum("sent").alias("transactions_in_group"))
    return grouped.join(groups, "root").select(
        "node.bank", "node.account", F.col("root.bank").alias("group_bank"), F.col("root.account").alias("group_account"),
        "accounts_in_group", "transactions_in_group", "sent", "received")


def account_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of connected accounts that each account of the pattern files belongs to."""
    return linked_accounts(laundering_rows(spark, base_dir))


def laundering_load_strict(spark: SparkSession, base_dir: str, table: str = TABLE + "_strict") -> DataFrame:
    """Strict parse (only lines inside BEGIN/END blocks) loaded into its own table."""
    replace_table(label_blocks_strict(pattern_lines(spark, base_dir)), table)
    return spark.table(table)


def transactions_unlabelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction fields of pattern lines without block labels."""
    return unlabelled(pattern_lines(spark, base_dir))


def transactions_preview(spark: SparkSession, base_dir: str, n: int = 5, table: str = TABLE) -> DataFrame:
    """n rows of the warehouse transaction table, loaded first if it is missing or was loaded from another folder."""
    if loaded_from(spark, table) != base_dir:
        laundering_load(spark, base_dir, table)
    return spark.table(table).limit(n)


_SUMMARY_KEYS = ["Currency", "Transaction_Type", "Flag", "From_ID", "Suspicious_Type"]


def amount_summary(rows: DataFrame, keys: list[str] = _SUMMARY_KEYS) -> DataFrame:
    """Count, total, mean and maximum amount per value of each grouping column.

    Rows are unpivoted to (group_by, group_value) once and aggregated in one pass, so
    all groupings share one scan and one shuffle.
    """
    pieces = ", ".join(f"'{k}', `{k}`" for k in keys)
    long = rows.select(F.expr(f"stack({len(keys)}, {pieces}) as (group_by, group_value)"), "Amount")
    return long.groupBy("group_by", "group_value").agg(
        F.count(F.lit(1)).alias("Transaction_Count"),
        F.count("Amount").alias("Amount_Count"),
        F.sum("Amount").alias("Total_Amount"),
        F.avg("Amount").alias("Average_Amount"),
        F.max("Amount").alias("Max_Amount"),
    )


def transaction_amount_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount count, total, mean and maximum per currency, payment type, flag, sender bank and pattern label."""
    return amount_summary(laundering_rows(spark, base_dir))


def transaction_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount ranks within each currency and the largest amount of each pattern label."""
    rows = laundering_rows(spark, base_dir)
    ranked = ordered.ordered_ranks(rows, ["Currency"], "Amount", "transaction_ranks")
    top = rows.groupBy("Suspicious_Type").agg(F.max("Amount").alias("max_amount_in_pattern"))
    out = ranked.join(top, ranked["Suspicious_Type"].eqNullSafe(top["Suspicious_Type"]), "left")
    return out.select(
        *[ranked[c] for c in rows.columns],
        ranked["rank_desc"].alias("rank_in_currency"), "rank_asc", "dense_rank_asc", "row_number_asc",
        "max_amount_in_pattern",
    )


def amount_category(amount: Column) -> Column:
    """Small below 1,000; Medium below 10,000; Large from 10,000 up; null stays null."""
    return F.when(amount < 1000, "Small").when(amount < 10000, "Medium").when(amount.isNotNull(), "Large")


def is_large_transaction(amount: Column) -> Column:
    """Strictly above 10,000; null stays null."""
    return amount > 10000


def calculate_tax(amount: Column, rate: float = 0.2) -> Column:
    """``rate`` times the amount; 0.0 when the amount is missing."""
    return F.coalesce(amount * F.lit(rate), F.lit(0.0))


def enrich_times(rows: DataFrame) -> DataFrame:
    """``rows`` with ``event_time``, the parsed ``Timestamp``; null where it is no time."""
    return rows.withColumn("event_time", D.parse_timestamp_ntz(F.col("Timestamp"), "yyyy/MM/dd HH:mm"))


def enrich(rows: DataFrame) -> DataFrame:
    """Amount category, large flag, tax and parsed date-time parts of each transaction."""
    a = F.col("Amount")
    return enrich_times(rows).select(
        "Timestamp", "From_ID", "To_ID", "Currency", "Amount", "Suspicious_Type",
        amount_category(a).alias("amount_category"), is_large_transaction(a).alias("is_large"),
        calculate_tax(a).alias("tax"), "event_time",
    ).select(
        "*", F.to_date("event_time").alias("event_date"),
        # Not date_format, which would read the time in the session's zone.
        F.concat_ws(":", *(F.lpad(part("event_time").cast("string"), 2, "0") for part in (F.hour, F.minute, F.second))).alias("event_clock"),
        F.year("event_time").alias("event_year"), F.month("event_time").alias("event_month"),
        F.dayofmonth("event_time").alias("event_day"),
    ).withColumn("event_clock", F.when(F.col("event_time").isNotNull(), F.col("event_clock")))


def transaction_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled transactions with amount category, large flag, tax and date-time parts."""
    return enrich(laundering_rows(spark, base_dir))


def transaction_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the parsed transactions, before loading."""
    return profile.profile_nulls(laundering_rows(spark, base_dir))


# Reference SQL (DuckDB dialect) stating what the parsers return, used by the tests.
_FIELDS_SQL = ",\n       ".join(
    (f"CASE WHEN regexp_matches(f[{i + 1}], '^\\s*[-+]?(\\d+\\.?\\d*|\\.\\d+)\\s*$') "
     f"THEN TRY_CAST(f[{i + 1}] AS DOUBLE) END AS {n}") if n in AMOUNT_FIELDS else f"f[{i + 1}] AS {n}"
    for i, n in enumerate(FIELDS)
)

LABELLED_TRANSACTIONS_SQL = f"""
WITH marked AS (
  SELECT source_file, line_no, value,
         CASE WHEN contains(value, 'BEGIN LAUNDERING ATTEMPT')
              THEN {{'label': string_split(value, ' - ')[2]}} END AS setter
  FROM pattern_lines),
filled AS (
  SELECT *, last_value(setter IGNORE NULLS) OVER (
           PARTITION BY source_file ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
  FROM marked),
kept AS (
  SELECT string_split(value, ',') AS f, state.label AS label FROM filled
  WHERE NOT contains(value, 'BEGIN LAUNDERING ATTEMPT') AND NOT contains(value, 'END LAUNDERING ATTEMPT'))
SELECT {_FIELDS_SQL},
       label AS Suspicious_Type
FROM kept
WHERE regexp_matches(f[1], '^\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}')
"""

STRICT_TRANSACTIONS_SQL = f"""
WITH stripped AS (
  SELECT source_file, line_no, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS s FROM pattern_lines),
marked AS (
  SELECT *, CASE WHEN starts_with(s, 'BEGIN LAUNDERING ATTEMPT -')
                 THEN {{'open': true, 'label': regexp_replace(s[27:], '^\\s+|\\s+$', '', 'g')}}
                 WHEN starts_with(s, 'END LAUNDERING ATTEMPT')
                 THEN {{'open': false, 'label': NULL}} END AS setter
  FROM stripped),
filled AS (
  SELECT *, last_value(setter IGNORE NULLS) OVER (
           PARTITION BY source_file ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
  FROM marked),
kept AS (
  SELECT string_split(s, ',') AS f, state.label AS label FROM filled
  WHERE setter IS NULL AND s <> '' AND coalesce(state.open, false))
SELECT {_FIELDS_SQL},
       label AS Suspicious_Type
FROM kept
"""

UNLABELLED_TRANSACTIONS_SQL = f"""
WITH kept AS (SELECT string_split(value, ',') AS f FROM pattern_lines)
SELECT {_FIELDS_SQL}
FROM kept
WHERE regexp_matches(f[1], '\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}')
"""

TRANSACTION_AMOUNT_SUMMARY_SQL = f"""
WITH t AS ({LABELLED_TRANSACTIONS_SQL}),
u AS (
  SELECT 'Currency' AS group_by, Currency AS group_value, Amount FROM t UNION ALL
  SELECT 'Transaction_Type', Transaction_Type, Amount FROM t UNION ALL
  SELECT 'Flag', Flag, Amount FROM t UNION ALL
  SELECT 'From_ID', From_ID, Amount FROM t UNION ALL
  SELECT 'Suspicious_Type', Suspicious_Type, Amount FROM t)
SELECT group_by, group_value, count(*) AS Transaction_Count, count(Amount) AS Amount_Count,
       sum(Amount) AS Total_Amount, avg(Amount) AS Average_Amount, max(Amount) AS Max_Amount
FROM u GROUP BY ALL
"""

TRANSACTION_ENRICHMENT_SQL = f"""
WITH t AS ({LABELLED_TRANSACTIONS_SQL}),
p AS (SELECT *, try_strptime(Timestamp, '%Y/%m/%d %H:%M') AS ts FROM t)
SELECT Timestamp, From_ID, To_ID, Currency, Amount, Suspicious_Type,
       CASE WHEN Amount < 1000 THEN 'Small' WHEN Amount < 10000 THEN 'Medium'
            WHEN Amount IS NOT NULL THEN 'Large' END AS amount_category,
       Amount > 10000 AS is_large, coalesce(0.2 * Amount, 0.0) AS tax, ts AS event_time,
       ts::DATE AS event_date, strftime(ts, '%H:%M:%S') AS event_clock, year(ts)::INT AS event_year,
       month(ts)::INT AS event_month, day(ts)::INT AS event_day
FROM p
"""

TRANSACTION_NULL_PROFILE_SQL = f"WITH t AS ({LABELLED_TRANSACTIONS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in AMOUNT_FIELDS else "") + ") AS null_count, count(*) AS row_count FROM t"
    for c in FIELDS + ["Suspicious_Type"]
)
