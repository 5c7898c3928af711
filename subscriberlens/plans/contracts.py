"""B2B engagement benchmark for first licence contracts.

Step one builds the cohort: new-business digital licence contracts of a start
range, minus agency-bought accounts and excluded prefixes, ranked among every
contract of their account; an account's sole first-rank contract with active
readers is expanded to its users and labelled ``renewed`` when a later contract
exists. Step two joins the cohort to daily user status inside each contract
and summarises engagement per contract (then into twenty tiles) and per
contract and day.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import lower_median, round_half_up
from ..operators.ordering import global_ntile
from ..operators.quantiles import COUNT, IS_MEDIAN, MEASURE, VALUE, mark_lower_median
from ..sources.runs import current_run, files_state, new_run
from ..sources.sinks import materialize
from ..sources.tables import scan_table, table_path

AGENCY_CATEGORY = "Agency"
AGENCY_AFTER = "2020-04-01"
COHORT_START = "2020-06-01"
COHORT_END = "2021-06-01"
NEW_BUSINESS = "New Business"
DIGITAL_LICENCE = "Digital Licence"
EDUCATION = "Education"
NO_ACCOUNT = "-1"
EXCLUDED_PREFIXES = ("BD-", "SVC-")
# Contract id prefix -> contract type; any other prefix has no type.
CONTRACT_TYPES = (("CORE", "CORE"), ("Trial", "Trial"))
B2B_SEGMENT = "B2B"
SAMPLE_JOB = "benchmark_sample"
SAMPLE_TABLES = ("subscriptions", "subscription_metrics", "subscription_users", "users")
MAX_DAYS = 365
TILES = 20

READER_COUNTS = [("core_readers", "ccr"), ("licensed_readers", "licensed_readers"),
                 ("assigned_readers", "assigned_readers"), ("active_readers", "active_readers"),
                 ("engaged_readers", "engaged_readers"), ("actual_core_readers", "actual_core_readers")]
READER_COLUMNS = [alias for _, alias in READER_COUNTS]
BASE_KEYS = ["account_id", "account_name", "status", "contract_id", "business_type", "start_ts", "end_ts",
             "licence_type", "is_education", "contract_type", "month_duration"]
COHORT_KEYS = ["account_id", "account_name", "status", "contract_id", "business_type", "start_ts", "end_ts",
               "licence_type", "user_id", "registered_ts", "is_education", "contract_type", "month_duration",
               "next_actions"]
CONTRACT_KEYS = ["account_id", "account_name", "status", "contract_id", "business_type", "start_ts", "end_ts",
                 "licence_type", "contract_type", "is_education", *READER_COLUMNS, "month_duration", "next_actions"]
DAILY_KEYS = [c for c in CONTRACT_KEYS if c != "engaged_readers"]
# Hash buckets spreading one contract's distinct users over window partitions in the exact measures.
USER_SPREAD = 256
SCORES = ["rfv_score", "onsite_volume", "onsite_frequency", "email_volume", "email_frequency"]


def excluded_accounts(subscriptions: DataFrame, category: str = AGENCY_CATEGORY, after=AGENCY_AFTER) -> DataFrame:
    """Distinct accounts with a subscription of ``category`` starting strictly after ``after``."""
    return (subscriptions.filter((F.col("customer_category") == category)
                                 & (F.col("start_ts") > F.lit(after).cast("timestamp")))
            .select("account_id").distinct())


def contract_type(contract_id: Column) -> Column:
    expr = None
    for prefix, label in CONTRACT_TYPES:
        cond = contract_id.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def contract_base(subscriptions: DataFrame, metrics: DataFrame, excluded: DataFrame, start=COHORT_START,
                  end=COHORT_END) -> DataFrame:
    """New-business digital licence contracts started in ``[start, end]`` with labels and reader counts.

    Account ``-1``, excluded prefixes and non-blank excluded accounts are
    removed; a NULL account or contract id fails the predicates.
    ``month_duration`` is whole days / 30 rounded half up. Reader counts are
    sums of distinct values per contract row, so repeated snapshot values
    count once.
    """
    keep = ((F.col("business_type") == NEW_BUSINESS) & (F.col("licence_solution") == DIGITAL_LICENCE)
            & F.to_date("start_ts").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
            & (F.col("account_id") != NO_ACCOUNT))
    for prefix in EXCLUDED_PREFIXES:
        keep = keep & ~F.col("contract_id").startswith(prefix)
    excl = excluded.filter(F.col("account_id") != "").select("account_id").distinct()
    subs = subscriptions.filter(keep).join(excl, "account_id", "left_anti")
    joined = subs.join(metrics, "subscription_key", "inner")
    labelled = joined.select(
        "account_id", "account_name", "status", "contract_id", "business_type", "start_ts", "end_ts",
        "licence_type",
        F.when(F.col("client_type") == EDUCATION, F.lit("Education")).otherwise(F.lit("no-Education")).alias("is_education"),
        contract_type(F.col("contract_id")).alias("contract_type"),
        round_half_up(F.datediff(F.to_date("end_ts"), F.to_date("start_ts")) / 30.0).cast("long").alias("month_duration"),
        *[F.col(src) for src, _ in READER_COUNTS])
    return labelled.groupBy(*BASE_KEYS).agg(*[F.sum_distinct(src).alias(alias) for src, alias in READER_COUNTS])


def contract_sequence(subscriptions: DataFrame, base: DataFrame) -> DataFrame:
    """Dense rank of start time among *all* subscriptions of each base account.

    Contracts the base dropped still take their place in the order. The rank
    is computed over distinct (account, start) pairs, so a large account is
    ranked from its distinct starts rather than every row, then joined back.
    """
    subs = subscriptions.join(base.select("account_id").distinct(), "account_id", "left_semi")
    starts = subs.select("account_id", "start_ts").distinct()
    ranked = starts.withColumn("rank_number", F.dense_rank().over(
        Window.partitionBy("account_id").orderBy("start_ts")).cast("int"))
    return subs.join(ranked, ["account_id", "start_ts"]).select("account_id", "contract_id", "rank_number").distinct()


def concurrent_contracts(base: DataFrame, sequence: DataFrame) -> DataFrame:
    """Distinct contracts per account, base account name and rank."""
    names = base.select("account_id", "account_name").distinct()
    return (names.join(sequence, "account_id")
            .groupBy("account_id", "account_name", "rank_number")
            .agg(F.count_distinct("contract_id").alias("sum_contracts")))


def first_contract_cohort(base: DataFrame, sequence: DataFrame, concurrent: DataFrame, subscriptions: DataFrame,
                          seats: DataFrame, users: DataFrame) -> DataFrame:
    """Users of each account's sole first-rank contract with active readers.

    The chosen contracts are expanded through every subscription row with their
    id, the seats of those rows and the users behind them; contracts without
    seats drop, and repeated seats change nothing. ``next_actions`` is ``renewed`` when the account has a
    second-rank contract of any kind, else ``cancelled``. Reader counts are
    sums of distinct values of the base row's counts, taken before users are
    joined: contracts are few, and only their ids meet the many seats.
    """
    first = sequence.filter(F.col("rank_number") == 1).select("account_id", "contract_id").distinct()
    sole = (concurrent.filter((F.col("rank_number") == 1) & (F.col("sum_contracts") == 1))
            .select("account_id").distinct())
    renewed = sequence.filter(F.col("rank_number") == 2).select("account_id").distinct() \
        .withColumn("next_actions", F.lit("renewed"))
    b = (base.filter(F.col("active_readers") >= 1)
         .join(first, ["account_id", "contract_id"], "left_semi")
         .join(sole, "account_id", "left_semi")
         .join(renewed, "account_id", "left")
         .withColumn("next_actions", F.coalesce("next_actions", F.lit("cancelled"))))
    b = b.groupBy(*BASE_KEYS, "next_actions").agg(*[F.sum_distinct(c).alias(c) for c in READER_COLUMNS])
    readers = (seats.select("subscription_key", "user_key")
               .join(subscriptions.select("contract_id", "subscription_key")
                     .join(b.select("contract_id"), "contract_id", "left_semi"), "subscription_key")
               .join(users.select("user_key", "user_id", "registered_ts"), "user_key")
               .select("contract_id", "user_id", "registered_ts").distinct())
    return b.join(readers, "contract_id").select(*COHORT_KEYS, *READER_COLUMNS)


def build_cohort(subscriptions: DataFrame, metrics: DataFrame, seats: DataFrame, users: DataFrame) -> DataFrame:
    """The whole first step, from raw licence tables to the benchmark sample."""
    base = contract_base(subscriptions, metrics, excluded_accounts(subscriptions))
    sequence = contract_sequence(subscriptions, base)
    return first_contract_cohort(base, sequence, concurrent_contracts(base, sequence), subscriptions, seats, users)


def engagement_days(cohort: DataFrame, status: DataFrame, bound_dates: bool = True) -> DataFrame:
    """Cohort rows joined to their B2B user-days inside the contract.

    A status row counts when it has a reader id, its day and its product start
    lie within the contract's calendar dates, and its last visit is not before
    the contract start. ``after_registration`` marks days strictly after the
    user's registration day. Repeated status rows are kept: they weigh means
    and medians. The range tests are residuals of a hash join on user id.

    With ``bound_dates`` the status scan is first limited to the span from the
    earliest contract start to the latest contract end (one small aggregate of
    the cohort), which prunes day partitions of a stored status table.
    """
    days = status.filter((F.col("segment") == B2B_SEGMENT) & F.col("visitor_id").isNotNull())
    if bound_dates:
        span = cohort.agg(F.min(F.to_date("start_ts")).alias("lo"), F.max(F.to_date("end_ts")).alias("hi")).first()
        if span["lo"] is None or span["hi"] is None:
            days = days.filter(F.lit(False))
        else:
            days = days.filter(F.col("status_date").between(F.lit(span["lo"]), F.lit(span["hi"])))
    days = days.select("user_id", "status_date", "product_start", "last_visit_ts", "is_engaged", *SCORES)
    c = cohort.withColumn("_start", F.to_date("start_ts")).withColumn("_end", F.to_date("end_ts")).alias("_c")
    d = days.alias("_d")
    cond = ((F.col("_c.user_id") == F.col("_d.user_id"))
            & F.col("_d.status_date").between(F.col("_c._start"), F.col("_c._end"))
            & F.col("_d.product_start").between(F.col("_c._start"), F.col("_c._end"))
            & (F.to_date(F.col("_d.last_visit_ts")) >= F.col("_c._start")))
    joined = c.join(d, cond, "inner")
    return joined.select(*[F.col(f"_c.{k}") for k in cohort.columns], F.col("_d.status_date"),
                         F.col("_d.is_engaged"), *[F.col(f"_d.{s}") for s in SCORES],
                         F.coalesce(F.col("_d.status_date") > F.to_date(F.col("_c.registered_ts")), F.lit(False))
                         .alias("after_registration"))


def engagement_measures(days: DataFrame, keys: Sequence[str], exact: bool = False) -> DataFrame:
    """Per group of ``keys``: distinct and engaged users, and the mean and median of each score.

    Sketch medians are one more partial aggregate. Exact medians need the
    distinct values of each score; see ``_exact_engagement``.
    """
    keys = list(keys)
    if exact:
        out = _exact_engagement(days, keys)
    else:
        out = days.groupBy(*keys).agg(
            F.count_distinct("user_id").alias("count_users"),
            F.count_distinct(F.when(F.col("is_engaged") == F.lit(True), F.col("user_id"))).alias("user_engaged"),
            *[F.avg(s).alias(f"avg_{s}") for s in SCORES],
            *[lower_median(s).alias(f"median_{s}") for s in SCORES])
    return out.select(*keys, "count_users", "user_engaged", *[c for s in SCORES for c in (f"avg_{s}", f"median_{s}")])


def _exact_engagement(days: DataFrame, keys: list[str]) -> DataFrame:
    """The engagement measures with exact lower medians, in one pass over the user-days.

    Each user-day becomes rows of ``(measure, value, user)``: its user, its user
    again if engaged, and its five scores. One partial aggregate counts them
    per distinct row, so a contract holding a third of all user-days spreads
    over its users and score values. Scores get running sums to find their
    lower medians (``mark_lower_median``); the final aggregate counts the
    distinct users and takes means as count-weighted sums. Every measure
    flows through one aggregate, one window and one final aggregate, so the
    user-days are computed once.
    """
    user_type = days.schema["user_id"].dataType
    no_user, no_value = F.lit(None).cast(user_type), F.lit(None).cast("double")

    def item(measure: int, value: Column, who: Column) -> Column:
        return F.struct(F.lit(measure).alias(MEASURE), value.alias(VALUE), who.alias("_u"))

    items = F.array(item(-1, no_value, F.col("user_id")),
                    item(-2, no_value, F.when(F.col("is_engaged") == F.lit(True), F.col("user_id"))),
                    *[item(i, F.col(s).cast("double"), no_user) for i, s in enumerate(SCORES)])
    rows = (days.select(*keys, F.explode(items).alias("_e")).select(*keys, "_e.*")
            .filter(F.col(VALUE).isNotNull() | F.col("_u").isNotNull()))
    counts = rows.groupBy(*keys, MEASURE, VALUE, "_u").agg(F.count(F.lit(1)).alias(COUNT))
    # User rows need no running sums; a hash spread keeps a hot contract's users out of one window task.
    spread = F.when(F.col(MEASURE) < 0, F.pmod(F.xxhash64("_u"), F.lit(USER_SPREAD))).otherwise(F.lit(0))
    marked = mark_lower_median(counts.withColumn("_spread", spread), [*keys, "_spread"])
    m, v, n = F.col(MEASURE), F.col(VALUE), F.col(COUNT)
    measures = [F.count(F.when(m == -1, F.lit(1))).alias("count_users"),
                F.count(F.when(m == -2, F.lit(1))).alias("user_engaged")]
    for i, s in enumerate(SCORES):
        measures += [(F.sum(F.when(m == i, v * n)) / F.sum(F.when(m == i, n))).alias(f"avg_{s}"),
                     F.max(F.when((m == i) & F.col(IS_MEDIAN), v)).alias(f"median_{s}")]
    return marked.groupBy(*keys).agg(*measures)


def contract_engagement(days: DataFrame, exact: bool = False) -> DataFrame:
    """Per contract: users, engaged users, and mean and median of the five scores.

    Uses user-days after registration. Medians are observed values: exact
    lower medians with ``exact``, otherwise from a mergeable quantile sketch.
    All aggregates combine partially, so a contract holding a third of all
    user-days is reduced in every task before the shuffle; exact medians
    shuffle value counts, which spread a hot contract over its values.
    """
    return engagement_measures(days.filter(F.col("after_registration")), CONTRACT_KEYS, exact)


def engagement_tiles(contracts: DataFrame, metric: str = "median_rfv_score", n: int = TILES,
                     name: str = "rfv_twentile") -> DataFrame:
    """Equal-count tiles by ascending ``metric`` with NULL first (see ``global_ntile``)."""
    return global_ntile(contracts, n, metric, name=name, nulls_first=True)


def daily_engagement_curve(days: DataFrame, max_days: int = MAX_DAYS, exact: bool = False) -> DataFrame:
    """Per contract and day: the engagement measures and the day's rank among observed days.

    No registration condition. ``rank_day`` is the dense rank of the day among
    the output days of the same contract id; days beyond ``max_days`` are cut.
    """
    per_day = engagement_measures(days, [*DAILY_KEYS, "status_date"], exact)
    w = Window.partitionBy("contract_id").orderBy("status_date")
    ranked = per_day.withColumn("rank_day", F.dense_rank().over(w).cast("int")).filter(F.col("rank_day") <= max_days)
    scores = [c for s in SCORES for c in (f"avg_{s}", f"median_{s}")]
    return ranked.select(*DAILY_KEYS, "status_date", "count_users", "user_engaged", "rank_day", *scores)


# ---------------------------------------------------------------------------
# Reading the standard tables

def _subs(spark: SparkSession, tables_dir: str):
    return scan_table(spark, tables_dir, "subscriptions"), scan_table(spark, tables_dir, "subscription_metrics")


def run_excluded_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return excluded_accounts(_subs(spark, tables_dir)[0])


def run_contract_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs, metrics = _subs(spark, tables_dir)
    return contract_base(subs, metrics, excluded_accounts(subs))


def run_contract_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs, _ = _subs(spark, tables_dir)
    return contract_sequence(subs, run_contract_base(spark, tables_dir))


def run_concurrent_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_contract_base(spark, tables_dir)
    subs, _ = _subs(spark, tables_dir)
    return concurrent_contracts(base, contract_sequence(subs, base))


def _sample_sources(spark: SparkSession, tables_dir: str) -> int:
    return files_state(spark, [table_path(tables_dir, n) for n in SAMPLE_TABLES])


def run_first_contract_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the benchmark sample and stores it for the engagement steps."""
    made_from = _sample_sources(spark, tables_dir)
    subs, metrics = _subs(spark, tables_dir)
    cohort = build_cohort(subs, metrics, scan_table(spark, tables_dir, "subscription_users"),
                          scan_table(spark, tables_dir, "users"))
    with new_run(spark, tables_dir, SAMPLE_JOB, made_from) as folder:
        return materialize(cohort, f"{folder}/benchmark_sample")


def benchmark_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored benchmark sample, built anew if there is none or the licence tables have changed since."""
    run = current_run(spark, tables_dir, SAMPLE_JOB)
    if run and run.made_from == _sample_sources(spark, tables_dir):
        return spark.read.parquet(f"{run.folder}/benchmark_sample")
    return run_first_contract_cohort(spark, tables_dir)


def _days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_days(benchmark_sample(spark, tables_dir), scan_table(spark, tables_dir, "user_daily_status"))


def run_contract_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-contract engagement with sketch medians, stored as the contract engagement table."""
    with new_run(spark, tables_dir, "contract_engagement") as folder:
        return materialize(contract_engagement(_days(spark, tables_dir)), f"{folder}/contract_engagement")


def run_contract_engagement_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_engagement(_days(spark, tables_dir), exact=True)


def run_engagement_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_tiles(run_contract_engagement(spark, tables_dir))


def run_daily_engagement_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily engagement curve with sketch medians, stored as the daily engagement table."""
    with new_run(spark, tables_dir, "daily_engagement_curve") as folder:
        return materialize(daily_engagement_curve(_days(spark, tables_dir)), f"{folder}/daily_engagement_curve")


def run_daily_engagement_curve_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_engagement_curve(_days(spark, tables_dir), exact=True)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the same results, used by the tests.

def _sumd(c: str, alias: str | None = None) -> str:
    return f"CAST(SUM(DISTINCT {c}) AS BIGINT) AS {alias or c}"


BENCHMARK_CTE = f"""
WITH excluded AS (
  SELECT DISTINCT account_id FROM subscriptions
  WHERE customer_category = 'Agency' AND start_ts > TIMESTAMPTZ '2020-04-01 00:00:00+00'
), base AS (
  SELECT account_id, account_name, status, contract_id, business_type, start_ts, end_ts, licence_type,
    CASE WHEN client_type = 'Education' THEN 'Education' ELSE 'no-Education' END AS is_education,
    CASE WHEN contract_id LIKE 'CORE%' THEN 'CORE' WHEN contract_id LIKE 'Trial%' THEN 'Trial' END AS contract_type,
    CAST(round((CAST(timezone('UTC', end_ts) AS DATE) - CAST(timezone('UTC', start_ts) AS DATE)) / 30.0) AS BIGINT)
      AS month_duration,
    {_sumd('core_readers', 'ccr')}, {_sumd('licensed_readers')}, {_sumd('assigned_readers')},
    {_sumd('active_readers')}, {_sumd('engaged_readers')}, {_sumd('actual_core_readers')}
  FROM subscriptions s JOIN subscription_metrics m USING (subscription_key)
  WHERE business_type = 'New Business' AND licence_solution = 'Digital Licence'
    AND CAST(timezone('UTC', start_ts) AS DATE) BETWEEN DATE '2020-06-01' AND DATE '2021-06-01'
    AND account_id <> '-1' AND contract_id NOT LIKE 'BD-%' AND contract_id NOT LIKE 'SVC-%'
    AND account_id NOT IN (SELECT account_id FROM excluded WHERE account_id IS NOT NULL AND account_id <> '')
  GROUP BY ALL
), sequence AS (
  SELECT DISTINCT account_id, contract_id,
    CAST(dense_rank() OVER (PARTITION BY account_id ORDER BY start_ts) AS INTEGER) AS rank_number
  FROM subscriptions WHERE account_id IN (SELECT account_id FROM base)
), concurrent AS (
  SELECT b.account_id, b.account_name, q.rank_number, CAST(COUNT(DISTINCT q.contract_id) AS BIGINT) AS sum_contracts
  FROM (SELECT DISTINCT account_id, account_name FROM base) b JOIN sequence q USING (account_id)
  GROUP BY ALL
), chosen AS (
  SELECT b.*, CASE WHEN EXISTS (SELECT 1 FROM sequence r WHERE r.account_id = b.account_id AND r.rank_number = 2)
                   THEN 'renewed' ELSE 'cancelled' END AS next_actions
  FROM base b
  WHERE b.active_readers >= 1
    AND EXISTS (SELECT 1 FROM sequence q WHERE q.account_id = b.account_id AND q.contract_id = b.contract_id
                AND q.rank_number = 1)
    AND b.account_id IN (SELECT account_id FROM concurrent WHERE rank_number = 1 AND sum_contracts = 1)
), cohort AS (
  SELECT c.account_id, c.account_name, c.status, c.contract_id, c.business_type, c.start_ts, c.end_ts, c.licence_type,
    u.user_id, u.registered_ts, c.is_education, c.contract_type, c.month_duration, c.next_actions,
    {_sumd('c.ccr', 'ccr')}, {_sumd('c.licensed_readers', 'licensed_readers')},
    {_sumd('c.assigned_readers', 'assigned_readers')}, {_sumd('c.active_readers', 'active_readers')},
    {_sumd('c.engaged_readers', 'engaged_readers')}, {_sumd('c.actual_core_readers', 'actual_core_readers')}
  FROM chosen c
  JOIN subscriptions s ON s.contract_id = c.contract_id
  JOIN (SELECT DISTINCT subscription_key, user_key FROM subscription_users) su ON su.subscription_key = s.subscription_key
  JOIN users u ON u.user_key = su.user_key
  GROUP BY c.account_id, c.account_name, c.status, c.contract_id, c.business_type, c.start_ts, c.end_ts,
    c.licence_type, u.user_id, u.registered_ts, c.is_education, c.contract_type, c.month_duration, c.next_actions
), days AS (
  SELECT c.*, d.status_date, d.is_engaged, d.rfv_score, d.onsite_volume, d.onsite_frequency, d.email_volume,
    d.email_frequency, COALESCE(d.status_date > CAST(timezone('UTC', c.registered_ts) AS DATE), false) AS after_reg
  FROM cohort c JOIN user_daily_status d ON d.user_id = c.user_id
  WHERE d.segment = 'B2B' AND d.visitor_id IS NOT NULL
    AND d.status_date BETWEEN CAST(timezone('UTC', c.start_ts) AS DATE) AND CAST(timezone('UTC', c.end_ts) AS DATE)
    AND d.product_start BETWEEN CAST(timezone('UTC', c.start_ts) AS DATE) AND CAST(timezone('UTC', c.end_ts) AS DATE)
    AND CAST(timezone('UTC', d.last_visit_ts) AS DATE) >= CAST(timezone('UTC', c.start_ts) AS DATE)
)
"""

_CONTRACT_KEYS_SQL = ", ".join(CONTRACT_KEYS)
_DAILY_KEYS_SQL = ", ".join(DAILY_KEYS)
_MEASURES_SQL = ("CAST(COUNT(DISTINCT user_id) AS BIGINT) AS count_users, "
                 "CAST(COUNT(DISTINCT CASE WHEN is_engaged THEN user_id END) AS BIGINT) AS user_engaged, "
                 + ", ".join(f"AVG({s}) AS avg_{s}, quantile_disc({s}, 0.5) AS median_{s}" for s in SCORES))

EXCLUDED_ACCOUNTS_SQL = BENCHMARK_CTE + "SELECT * FROM excluded"
CONTRACT_BASE_SQL = BENCHMARK_CTE + "SELECT * FROM base"
CONTRACT_SEQUENCE_SQL = BENCHMARK_CTE + "SELECT * FROM sequence"
CONCURRENT_CONTRACTS_SQL = BENCHMARK_CTE + "SELECT * FROM concurrent"
FIRST_CONTRACT_COHORT_SQL = BENCHMARK_CTE + "SELECT * FROM cohort"
CONTRACT_ENGAGEMENT_EXACT_SQL = BENCHMARK_CTE + f"""
SELECT {_CONTRACT_KEYS_SQL}, {_MEASURES_SQL} FROM days WHERE after_reg GROUP BY {_CONTRACT_KEYS_SQL}
"""
DAILY_ENGAGEMENT_CURVE_EXACT_SQL = BENCHMARK_CTE + f"""
SELECT {_DAILY_KEYS_SQL}, status_date, count_users, user_engaged, rank_day,
  {", ".join(f"avg_{s}, median_{s}" for s in SCORES)}
FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY contract_id ORDER BY status_date) AS INTEGER) AS rank_day
      FROM (SELECT {_DAILY_KEYS_SQL}, status_date, {_MEASURES_SQL} FROM days GROUP BY {_DAILY_KEYS_SQL}, status_date))
WHERE rank_day <= 365
"""
