"""Plans that search the archive for fraud patterns the three screening rules miss."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.labels import find_fraud_users
from txnrisk.operators.losses import find_compromised_merchants
from txnrisk.operators.patterns import (
    find_amount_outliers,
    find_country_changes,
    find_double_charges,
)
from txnrisk.operators.propagation import propagate_risk
from txnrisk.operators.rings import (
    find_rings,
    find_shared_strikes,
    find_reachable_users,
)
from txnrisk.plans import shared_sql as sql
from txnrisk.sources.dataset import Dataset


def country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a user's consecutive payments from different countries within five minutes."""
    return find_country_changes(Dataset(spark, data_dir).archive(tokens=True))


COUNTRY_CHANGES_SQL = f"""
    SELECT user_id, lag(event_id) OVER trail AS previous_event_id,
        lag(event_time) OVER trail AS previous_time, lag(country) OVER trail AS previous_country,
        event_id, event_time, country,
        (epoch_us(event_time) - epoch_us(previous_time)) / 1e6 AS gap_seconds
    FROM {sql.with_window_start(sql.ARCHIVE)} WHERE user_id IS NOT NULL AND country IS NOT NULL
    WINDOW trail AS (PARTITION BY user_id ORDER BY event_time, event_id NULLS FIRST, country)
    QUALIFY country <> previous_country AND gap_seconds <= 300"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges made under a new transaction ID within one minute."""
    return find_double_charges(Dataset(spark, data_dir).archive(tokens=True))


DOUBLE_CHARGES_SQL = f"""
    WITH charges AS (
        SELECT user_id, merchant, currency, amount, transaction_id, min(event_time) AS event_time
        FROM {sql.ARCHIVE} WHERE isfinite(amount) AND amount > 0 GROUP BY ALL)
    SELECT *, lag(transaction_id) OVER alike AS previous_transaction_id,
        lag(event_time) OVER alike AS previous_time
    FROM charges WHERE COLUMNS(*) IS NOT NULL
    WINDOW alike AS (
        PARTITION BY user_id, merchant, currency, amount ORDER BY event_time, transaction_id)
    QUALIFY event_time <= previous_time + INTERVAL 60 SECOND"""


def user_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments over ten times the user's median amount, which a global threshold can miss."""
    return find_amount_outliers(
        Dataset(spark, data_dir).table("card_transactions", tokens=True)
    )


USER_AMOUNT_OUTLIERS_SQL = """
    SELECT user_id, currency, event_id, transaction_id, amount,
        count(*) OVER payer AS history_count,
        quantile_disc(amount, 0.5) OVER payer AS median_amount,
        amount / median_amount AS times_median, amount <= 3000 AS under_limit
    FROM card_transactions
    WHERE user_id IS NOT NULL AND currency IS NOT NULL AND isfinite(amount) AND amount > 0
    WINDOW payer AS (PARTITION BY user_id, currency)
    QUALIFY history_count >= 5 AND amount > 10 * median_amount"""


_LINKS = f"""strikes AS (
        SELECT DISTINCT user_id, merchant, window_start FROM {sql.with_window_start(sql.ARCHIVE)}
        WHERE isfinite(amount) AND amount > 3000),
    links AS (
        SELECT DISTINCT a.user_id, b.user_id AS partner
        FROM strikes a JOIN strikes b USING (merchant, window_start)
        WHERE a.user_id <> b.user_id)"""
_FRAUD_USERS = """(
    SELECT DISTINCT user_id FROM card_transactions JOIN fraud_labels USING (transaction_id)
    WHERE is_fraud = 1 AND user_id IS NOT NULL)"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users whose high-value payments share a merchant and window."""
    return find_rings(find_shared_strikes(Dataset(spark, data_dir).archive()))


FRAUD_RINGS_SQL = f"""
    WITH RECURSIVE {_LINKS},
    reach AS (
        SELECT user_id, partner FROM links
        UNION SELECT r.user_id, l.partner FROM reach r JOIN links l ON l.user_id = r.partner)
    SELECT user_id, min(partner) AS ring_id, count(*) AS ring_size FROM reach GROUP BY user_id"""


def hops_from_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hops from each user to the nearest known fraud user in the high-value payment graph."""
    dataset = Dataset(spark, data_dir)
    fraud_users_df = find_fraud_users(
        dataset.table("card_transactions", tokens=True), dataset.table("fraud_labels")
    )
    return find_reachable_users(fraud_users_df, find_shared_strikes(dataset.archive()))


HOPS_FROM_KNOWN_FRAUD_SQL = f"""
    WITH RECURSIVE {_LINKS},
    found (user_id, hops, nearest_source) USING KEY (user_id) AS (
        SELECT user_id, 0, user_id FROM {_FRAUD_USERS}
        UNION ALL
        SELECT partner, min(hops) + 1, min(nearest_source) FROM found JOIN links USING (user_id)
        WHERE partner NOT IN (SELECT user_id FROM recurring.found) GROUP BY partner)
    SELECT * FROM found"""


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from confirmed fraud through shared merchants to rank unflagged users."""
    dataset = Dataset(spark, data_dir)
    transactions_df = dataset.table("card_transactions", tokens=True)
    return propagate_risk(
        transactions_df,
        find_fraud_users(transactions_df, dataset.table("fraud_labels")),
    )


RISK_PROPAGATION_SQL = f"""
    WITH RECURSIVE passes AS (
        SELECT DISTINCT 0 AS pass, user_id, merchant, (known.user_id IS NOT NULL)::DOUBLE AS prior,
            NULL::DOUBLE AS merchant_risk, prior AS user_risk
        FROM card_transactions LEFT JOIN {_FRAUD_USERS} known USING (user_id)
        WHERE user_id IS NOT NULL AND merchant IS NOT NULL
        UNION ALL
        SELECT pass + 1, user_id, merchant, prior, shared,
            0.15 * prior + 0.85 * avg(shared) OVER (PARTITION BY user_id)
        FROM (SELECT *, avg(user_risk) OVER (PARTITION BY merchant) AS shared
            FROM passes WHERE pass < 10))
    SELECT 'user' AS node_type, user_id AS node_name, count(*) AS degree, min(user_risk) AS risk
    FROM passes WHERE pass = 10 GROUP BY user_id
    UNION ALL
    SELECT 'merchant', merchant, count(*), min(merchant_risk)
    FROM passes WHERE pass = 10 GROUP BY merchant"""


def points_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possibly compromised merchants whose customers later have unusually high fraud rates."""
    dataset = Dataset(spark, data_dir)
    return find_compromised_merchants(
        dataset.archive(tokens=True), dataset.table("fraud_labels")
    )


POINTS_OF_COMPROMISE_SQL = f"""
    WITH payments AS (
        SELECT *, min(event_time) FILTER (is_fraud = 1) OVER (PARTITION BY user_id) AS first_fraud
        FROM {sql.LABELLED_ROWS} WHERE user_id IS NOT NULL),
    customers AS (
        SELECT merchant, user_id, min(event_time) FILTER (first_fraud IS NOT NULL) AS exposure
        FROM payments
        WHERE merchant IS NOT NULL AND (first_fraud IS NULL OR event_time < first_fraud)
        GROUP BY ALL),
    merchants AS (
        SELECT merchant, count(*) AS customer_count, count(exposure) AS victim_count,
            min(exposure) AS first_exposure, max(exposure) AS last_exposure,
            (SELECT count(exposure) / count(*) FROM customers) AS share
        FROM customers GROUP BY merchant)
    SELECT * EXCLUDE (share), customer_count * share AS expected_victims,
        CASE WHEN victim_count = 0 OR share = 1 THEN 1 ELSE list_sum([
            exp(lgamma(customer_count + 1) - lgamma(k + 1) - lgamma(customer_count - k + 1)
                + k * ln(share) + (customer_count - k) * ln(1 - share))
            FOR k IN range(victim_count, customer_count + 1)]) END AS chance,
        chance * count(*) OVER () <= 0.01 AS is_compromised
    FROM merchants"""
