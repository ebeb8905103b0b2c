"""Reports for evaluating and tuning the fraud rules."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import tuning
from txnrisk.operators.currency import compare_usd_alerts
from txnrisk.operators.losses import sum_daily_losses
from txnrisk.operators.messages import decode_transactions
from txnrisk.operators.scoring import SCORED_FIELDS, score_windows
from txnrisk.plans import shared_sql as sql
from txnrisk.sources.dataset import Dataset


def flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each flag combination and show where the alert cutoff and loader filter disagree."""
    return tuning.count_flag_combinations(
        score_windows(Dataset(spark, data_dir).archive())
    )


FLAG_COMBINATIONS_SQL = f"""
    WITH combinations AS (
        SELECT (n >> 2)::INT AS high_value_flag, (n >> 1 & 1)::INT AS location_change_flag,
            (n & 1)::INT AS high_frequency_flag,
            2 * high_value_flag + 2 * location_change_flag + high_frequency_flag AS fraud_score,
            fraud_score >= 2 AS passes_cutoff, n > 0 AS passes_gate
        FROM range(8) numbers(n))
    SELECT *, window_count / nullif(sum(window_count) OVER (), 0) AS window_share FROM (
        SELECT c.*, count(window_start) AS window_count,
            coalesce(sum(txn_count), 0)::BIGINT AS txn_count, count(DISTINCT user_id) AS user_count
        FROM combinations c LEFT JOIN {sql.ARCHIVE_WINDOWS} USING ({sql.FLAG_FIELDS})
        GROUP BY ALL)"""


def rule_set_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate rule set and report its alert volume, precision and recall."""
    dataset = Dataset(spark, data_dir)
    labels = dataset.table("fraud_labels")
    rule_sets = dataset.table("rule_sets")
    return tuning.backtest(dataset.archive(tokens=True), labels, rule_sets)


RULE_SET_BACKTEST_SQL = f"""
    WITH candidates AS (SELECT * FROM rule_sets WHERE window_seconds > 0),
    windows AS (
        SELECT window_seconds, {sql.FEATURES}, max(is_fraud) AS is_fraud
        FROM (SELECT *, unnest((SELECT list(DISTINCT window_seconds) FROM candidates))
            AS window_seconds FROM {sql.LABELLED_ROWS})
        GROUP BY window_seconds, user_id, {sql.window_start_of("event_time", "window_seconds")}),
    verdicts AS (
        SELECT *, if(max_amount > amount_limit, value_weight, 0)
            + if(distinct_countries > country_limit, location_weight, 0)
            + if(txn_count > count_limit, frequency_weight, 0) >= alert_cutoff AS alerts
        FROM candidates LEFT JOIN windows USING (window_seconds))
    SELECT rule_set_id, rule_set_name, count(txn_count) AS window_count,
        count(txn_count) FILTER (alerts) AS alert_count,
        count(*) FILTER (alerts AND is_fraud = 1) AS true_alerts,
        count(*) FILTER (alerts AND is_fraud = 0) AS false_alerts,
        count(*) FILTER (NOT alerts AND is_fraud = 1) AS missed_frauds,
        true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
        true_alerts / nullif(true_alerts + missed_frauds, 0) AS alert_recall
    FROM verdicts GROUP BY rule_set_id, rule_set_name"""


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the amount rule at every possible threshold."""
    dataset = Dataset(spark, data_dir)
    return tuning.compute_precision_recall_curve(
        dataset.table("card_transactions"), dataset.table("fraud_labels")
    )


AMOUNT_THRESHOLD_CURVE_SQL = """
    WITH payments AS (
        SELECT max(amount) AS threshold, is_fraud
        FROM card_transactions JOIN fraud_labels USING (transaction_id)
        WHERE isfinite(amount) AND is_fraud IN (0, 1) GROUP BY transaction_id, is_fraud)
    SELECT DISTINCT threshold, count(*) FILTER (is_fraud = 1) OVER above AS frauds_above,
        count(*) FILTER (is_fraud = 0) OVER above AS genuine_above,
        frauds_above / nullif(frauds_above + genuine_above, 0) AS rule_precision,
        frauds_above / nullif(sum(is_fraud) OVER (), 0) AS rule_recall,
        genuine_above / nullif(sum(1 - is_fraud) OVER (), 0) AS false_positive_rate
    FROM payments
    WINDOW above AS (ORDER BY threshold DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def split_window_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that per-batch detection misses, repeats or understates at batch boundaries."""
    messages = Dataset(spark, data_dir).spread("transaction_messages")
    return tuning.compare_split_windows(decode_transactions(messages, SCORED_FIELDS))


SPLIT_WINDOW_LOSSES_SQL = f"""
    SELECT w.user_id, w.window_start, w.fraud_score AS whole_score, count(*) AS batch_count,
        count(*) FILTER (b.fraud_score >= 2) AS alerting_batches,
        max(b.fraud_score) AS best_batch_score,
        CASE WHEN alerting_batches = 0 THEN 'missed' WHEN alerting_batches > 1 THEN 'repeated'
            WHEN best_batch_score < whole_score THEN 'understated' ELSE 'same' END AS verdict
    FROM {sql.scored_windows(sql.with_window_start(sql.DECODED))} w JOIN {sql.BATCH_WINDOWS} b
        ON b.user_id IS NOT DISTINCT FROM w.user_id AND b.window_start = w.window_start
    WHERE w.fraud_score >= 2 GROUP BY 1, 2, 3 HAVING batch_count > 1"""


def duplicate_inflated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose count, and possibly score, is inflated by duplicate transactions."""
    return tuning.find_windows_with_duplicates(Dataset(spark, data_dir).archive())


_UNIQUE_COUNT = (
    "count(DISTINCT transaction_id) + count(*) - count(transaction_id) AS unique_count,"
)
DUPLICATE_INFLATED_WINDOWS_SQL = f"""
    SELECT user_id, window_start, txn_count, unique_count, fraud_score,
        fraud_score - high_frequency_flag + (unique_count > 5)::INT AS unique_score
    FROM {sql.scored_windows(sql.with_window_start(sql.ARCHIVE), _UNIQUE_COUNT)} WHERE unique_count < txn_count"""


def currency_adjusted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which alerts are added or removed when the amount rule is applied in USD."""
    dataset = Dataset(spark, data_dir)
    return compare_usd_alerts(
        dataset.archive(tokens=True), dataset.table("exchange_rates")
    )


_RATED = f"""(
    SELECT t.*, if(t.currency = 'USD', 1, usd_rate) AS rate
    FROM {sql.with_window_start(sql.ARCHIVE)} t
    ASOF LEFT JOIN (SELECT * FROM exchange_rates WHERE isfinite(usd_rate) AND usd_rate > 0) r
        ON t.currency = r.currency AND t.event_time::DATE >= r.rate_date)"""
_IN_DOLLARS = """max(amount * rate) AS max_usd,
    count(amount) FILTER (rate IS NULL) AS unconverted_count,"""
CURRENCY_ADJUSTED_ALERTS_SQL = f"""
    SELECT user_id, window_start, max_amount, max_usd, fraud_score AS raw_score,
        fraud_score - 2 * high_value_flag + if(max_usd > 3000, 2, 0) AS usd_score, unconverted_count
    FROM {sql.scored_windows(_RATED, _IN_DOLLARS)} WHERE raw_score >= 2 OR usd_score >= 2"""


def daily_fraud_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and USD value of confirmed fraud that the rules caught and missed."""
    dataset = Dataset(spark, data_dir)
    labels = dataset.table("fraud_labels")
    rates = dataset.table("exchange_rates")
    return sum_daily_losses(dataset.archive(tokens=True), labels, rates)


DAILY_FRAUD_LOSSES_SQL = f"""
    WITH frauds AS (
        SELECT min(event_time)::DATE AS event_date, bool_or(fraud_score >= 2) AS caught,
            max(amount * rate) FILTER (isfinite(amount * rate) AND amount * rate > 0) AS usd
        FROM {_RATED} t JOIN fraud_labels USING (transaction_id) JOIN {sql.ARCHIVE_WINDOWS} w
            ON t.user_id IS NOT DISTINCT FROM w.user_id AND t.window_start = w.window_start
        WHERE is_fraud = 1 GROUP BY transaction_id)
    SELECT event_date, count(*) FILTER (caught) AS caught_count,
        count(*) FILTER (NOT caught) AS missed_count, count(*) - count(usd) AS unpriced_count,
        coalesce(sum(usd) FILTER (caught), 0) AS caught_usd,
        coalesce(sum(usd) FILTER (NOT caught), 0) AS missed_usd
    FROM frauds GROUP BY event_date"""
