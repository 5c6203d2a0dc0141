"""Queries for account behaviour monitoring and alert triage."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators import behaviour, counterparties, reviews, triage
from riskmill.plans import extracts
from riskmill.queries import inputs
from riskmill.queries.inputs import (
    DAY_NUMBER_EXPR,
    DECIMAL_AMOUNT_EXPR,
    TOTAL_AMOUNT_EXPR,
    WITH_LAYERS,
)
from riskmill.sinks.scratch import make_scratch_path
from riskmill.sources.dataset import label_reviews


def alert_triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route alerts to automatic action or analyst review, and write daily queues ranked by descending amount."""
    return extracts.publish_triage_queues(
        inputs.scored(spark, data_dir), make_scratch_path(spark, "triage")
    )


ALERT_TRIAGE_QUEUE_SQL = f"""{WITH_LAYERS}
SELECT if(risk_score = 3, 'auto_action', 'review') AS route, {DAY_NUMBER_EXPR} AS day_number,
       rank() OVER (PARTITION BY route, day_number ORDER BY amount DESC) AS priority,
       step_hour, origin_account, dest_account, amount
FROM scored WHERE is_suspicious"""


def export_alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's inbound and outbound transactions within +/-24 hours of its alerts, for investigators."""
    return extracts.export_alert_evidence(
        inputs.staged(spark, data_dir), make_scratch_path(spark, "evidence")
    ).read()


EXPORT_ALERT_EVIDENCE_SQL = f"""{WITH_LAYERS},
payments AS (SELECT * FROM scored UNION ALL BY NAME
             SELECT * FROM staged WHERE (transaction_type IN ('TRANSFER', 'CASH_OUT')) IS NOT TRUE),
entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, * FROM (
        SELECT origin_account AS account, 'out' AS direction, step_hour, transaction_type, amount,
               dest_account AS counterparty, is_suspicious IS TRUE AS is_alert FROM payments
        UNION ALL SELECT dest_account, 'in', step_hour, transaction_type, amount, origin_account, false FROM payments)),
alerts AS (SELECT DISTINCT account, step_hour AS alert_step FROM entries WHERE is_alert)
SELECT account, direction, step_hour, transaction_type, amount, counterparty, alert_step, is_alert
FROM entries JOIN alerts USING (account) WHERE abs(step_hour - alert_step) <= 24
QUALIFY row_number() OVER (PARTITION BY entry ORDER BY abs(step_hour - alert_step), alert_step) = 1"""


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's alerts into cases with a 24-hour inactivity gap, to avoid duplicate investigations."""
    return triage.group_alerts_into_cases(inputs.scored(spark, data_dir))


ALERT_CASES_SQL = f"""{WITH_LAYERS},
alerts AS (SELECT * FROM scored WHERE is_suspicious AND origin_account IS NOT NULL AND step_hour IS NOT NULL),
hours AS (SELECT DISTINCT origin_account, step_hour FROM alerts),
cases AS (
    SELECT *, row_number() OVER (PARTITION BY origin_account ORDER BY step_hour) AS case_number
    FROM hours h ANTI JOIN hours e
      ON e.origin_account = h.origin_account AND h.step_hour - e.step_hour BETWEEN 1 AND 24)
SELECT origin_account, case_number, min(step_hour) AS first_step, max(step_hour) AS last_step, count(*) AS alerts,
       {TOTAL_AMOUNT_EXPR} AS total_amount, max(risk_score) AS top_score, count(*) FILTER (is_fraud = 1) AS frauds
FROM alerts ASOF JOIN cases USING (origin_account, step_hour) GROUP BY ALL"""


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly count and total amount of feed alerts awaiting a first review."""
    return reviews.compute_review_backlog(
        inputs.read_scored_feed(spark, data_dir), label_reviews(spark, data_dir)
    )


REVIEW_BACKLOG_SQL = f"""{WITH_LAYERS},
alerts AS (
    SELECT arrival_hour, amount, (SELECT min(greatest(review_hour, arrival_hour)) FROM label_reviews r
                                  WHERE r.message_id = m.message_id AND review_hour IS NOT NULL) AS closed_at
    FROM feed_scored m WHERE is_suspicious),
hours AS (SELECT DISTINCT unnest([arrival_hour, closed_at]) AS hour FROM alerts)
SELECT hour, count(*) FILTER (arrival_hour = hour) AS raised, count(*) FILTER (closed_at = hour) AS reviewed,
       count(*) FILTER (waiting) AS open_alerts,
       coalesce(sum({DECIMAL_AMOUNT_EXPR}) FILTER (waiting), 0)::DOUBLE AS open_amount
FROM (SELECT *, (closed_at <= hour) IS NOT TRUE AS waiting FROM hours JOIN alerts ON arrival_hour <= hour)
GROUP BY hour"""


def account_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, compute the sender's rolling 24-hour transaction count and total amount."""
    return behaviour.account_velocity(inputs.staged(spark, data_dir))


ACCOUNT_VELOCITY_24H_SQL = f"""{WITH_LAYERS}
SELECT origin_account, step_hour, amount, count(*) OVER recent AS txns_24h,
       (sum({DECIMAL_AMOUNT_EXPR}) OVER recent)::DOUBLE AS amount_24h,
       step_hour - max(step_hour) OVER earlier AS hours_since_previous
FROM staged WHERE origin_account IS NOT NULL AND step_hour IS NOT NULL
WINDOW recent AS (PARTITION BY origin_account ORDER BY step_hour RANGE 23 PRECEDING),
       earlier AS (PARTITION BY origin_account ORDER BY step_hour RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def amount_vs_sender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions above five times the sender's historical mean, given at least three prior transactions."""
    return behaviour.amount_vs_sender_history(inputs.features(spark, data_dir))


AMOUNT_VS_SENDER_HISTORY_SQL = f"""{WITH_LAYERS},
history AS (
    SELECT origin_account, step_hour, amount, count(*) OVER earlier AS prior_txns,
           sum({DECIMAL_AMOUNT_EXPR}) OVER earlier AS prior_sum
    FROM features WHERE amount > 0 AND origin_account IS NOT NULL AND step_hour IS NOT NULL
    WINDOW earlier AS (PARTITION BY origin_account ORDER BY step_hour
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT * EXCLUDE (prior_sum), prior_sum::DOUBLE / prior_txns AS prior_mean, amount / prior_mean AS ratio
FROM history WHERE prior_txns >= 3 AND {DECIMAL_AMOUNT_EXPR} * prior_txns > 5 * prior_sum"""


def structuring_within_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with bursts of transfers just under the reporting limit, and their peak 24-hour window."""
    return behaviour.find_structuring_bursts(inputs.staged(spark, data_dir))


STRUCTURING_WITHIN_24H_SQL = f"""{WITH_LAYERS},
used AS (SELECT * FROM staged
         WHERE transaction_type = 'TRANSFER' AND amount BETWEEN 9000 AND 10000 AND step_hour IS NOT NULL),
ends AS (SELECT DISTINCT origin_account, step_hour AS last_step,
                count(*) OVER (PARTITION BY origin_account) AS total_transfers FROM used),
windows AS (
    SELECT origin_account, count(*) AS peak_transfers, {TOTAL_AMOUNT_EXPR} AS peak_amount, min(step_hour) AS first_step,
           last_step, total_transfers
    FROM ends JOIN used USING (origin_account) WHERE last_step - step_hour BETWEEN 0 AND 23 GROUP BY ALL)
SELECT DISTINCT ON (origin_account) * FROM windows WHERE peak_transfers >= 2
ORDER BY origin_account, peak_transfers DESC, last_step"""


def balance_continuity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose opening balance differs from the sender's previous closing balance."""
    return behaviour.find_balance_continuity_gaps(inputs.staged(spark, data_dir))


BALANCE_CONTINUITY_GAPS_SQL = """
SELECT nameOrig AS origin_account, step AS step_hour, lag(step) OVER spending AS previous_step,
       lag(newbalanceOrig) OVER spending AS previous_balance, oldbalanceOrg AS opening_balance,
       opening_balance - previous_balance AS gap
FROM raw_transactions WHERE nameOrig IS NOT NULL AND step + oldbalanceOrg + newbalanceOrig IS NOT NULL
WINDOW spending AS (PARTITION BY nameOrig ORDER BY step, oldbalanceOrg DESC, newbalanceOrig DESC)
QUALIFY abs(gap) >= 0.005"""


def transfer_then_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cash-outs to inbound transfers of the same amount in the preceding 24 hours."""
    return behaviour.match_cash_outs_to_transfers(inputs.staged(spark, data_dir))


TRANSFER_THEN_CASH_OUT_SQL = """
WITH cash_outs AS (SELECT *, row_number() OVER () AS id FROM raw_transactions WHERE type = 'CASH_OUT' AND amount > 0)
SELECT t.nameOrig AS source_account, c.nameOrig AS via_account, c.nameDest AS cash_out_dest, c.amount,
       t.step AS transfer_step, c.step AS cash_out_step, count(*) OVER (PARTITION BY id) AS candidates
FROM cash_outs c JOIN raw_transactions t
  ON t.type = 'TRANSFER' AND t.nameDest = c.nameOrig AND t.amount = c.amount AND c.step - t.step BETWEEN 0 AND 24
QUALIFY row_number() OVER (PARTITION BY id ORDER BY t.step DESC, t.nameOrig NULLS LAST) = 1"""


def receiver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each receiving account: distinct senders, flagged and fraud counts, and amounts received and sent."""
    return behaviour.build_receiver_profiles(inputs.scored(spark, data_dir))


RECEIVER_PROFILES_SQL = f"""{WITH_LAYERS}
SELECT dest_account, count(*) AS txns, count(*) FILTER (is_suspicious) AS flagged,
       count(*) FILTER (is_fraud = 1) AS frauds, count(DISTINCT origin_account) AS senders,
       coalesce({TOTAL_AMOUNT_EXPR}, 0) AS amount_received,
       coalesce((SELECT {TOTAL_AMOUNT_EXPR} FROM scored s WHERE s.origin_account = r.dest_account), 0) AS amount_sent
FROM scored r WHERE dest_account IS NOT NULL GROUP BY dest_account"""


def pass_through_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when an account has forwarded, to within 10%, a trailing 24-hour transfer inflow of 10,000 or more."""
    return counterparties.find_pass_through_hours(inputs.staged(spark, data_dir))


PASS_THROUGH_HOURS_SQL = f"""{WITH_LAYERS},
used AS (SELECT * FROM features WHERE amount > 0 AND origin_account IS DISTINCT FROM dest_account),
moves AS (
    SELECT account, step_hour, sum(got) AS got, sum(gave) AS gave FROM (
        SELECT origin_account AS account, step_hour, 0 AS got, {DECIMAL_AMOUNT_EXPR} AS gave FROM used
        UNION ALL SELECT dest_account, step_hour, {DECIMAL_AMOUNT_EXPR}, 0 FROM used WHERE transaction_type = 'TRANSFER')
    GROUP BY ALL),
ledger AS (
    SELECT s.account, s.step_hour, m.gave,
           sum(m.got) OVER so_far AS got_by_then, sum(m.gave) OVER so_far AS gave_by_then
    FROM moves s JOIN moves m ON m.account = s.account AND s.step_hour - m.step_hour BETWEEN 0 AND 23
    WHERE s.gave > 0 WINDOW so_far AS (PARTITION BY s.account, s.step_hour ORDER BY m.step_hour)),
totals AS (
    SELECT account, step_hour, max(got_by_then) AS money_in, sum(gave) FILTER (got_by_then > 0) AS money_since,
           max(gave_by_then) - greatest(max(gave_by_then - got_by_then), 0) AS money_out
    FROM ledger GROUP BY ALL)
SELECT account, step_hour, money_in::DOUBLE AS amount_in, money_out::DOUBLE AS amount_out
FROM totals WHERE money_in >= 10000 AND 10 * money_out >= 9 * money_in AND 10 * money_since <= 11 * money_in"""


def fan_in_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts receiving transfers from three or more senders within 24 hours, and their peak sender count."""
    return counterparties.find_fan_in_bursts(inputs.staged(spark, data_dir))


FAN_IN_BURSTS_SQL = f"""{WITH_LAYERS},
used AS (SELECT * FROM staged WHERE transaction_type = 'TRANSFER' AND origin_account <> dest_account),
windows AS (
    SELECT dest_account, count(DISTINCT origin_account) AS peak_senders, peak_step
    FROM (SELECT DISTINCT dest_account, step_hour AS peak_step FROM used) JOIN used USING (dest_account)
    WHERE peak_step - step_hour BETWEEN 0 AND 23 GROUP BY ALL)
SELECT DISTINCT ON (dest_account) * FROM windows WHERE peak_senders >= 3
ORDER BY dest_account, peak_senders DESC, peak_step"""
