"""DuckDB SQL stating what the training-log jobs return, over views named as
the tables."""

# Exact repeats once; per (run_id, epoch, metric, step) the row with the
# latest logged_at, then received_at, survives.
_CLEAN = """
distinct_rows AS (SELECT DISTINCT * FROM run_metrics),
ranked_rows AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch, metric, step
                               ORDER BY logged_at DESC, received_at DESC, value DESC NULLS LAST,
                                        batch_size DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, epoch, metric, step) AS versions
  FROM distinct_rows
),
clean AS (SELECT * FROM ranked_rows WHERE rn = 1)"""

CLEAN_CTES = "WITH " + _CLEAN.strip()

CLEAN_RUN_METRICS_SQL = CLEAN_CTES + """
SELECT run_id, epoch, metric, step, value, batch_size, logged_at, (versions - 1)::INTEGER AS replaced FROM clean"""

# A row is redone if its run later logged another epoch, and after that this epoch and metric again.
ATTEMPT_CTES = CLEAN_CTES + """,
ends AS (SELECT run_id, epoch, metric, max(logged_at) AS last_at FROM run_metrics GROUP BY run_id, epoch, metric),
attempts AS (
  SELECT c.* FROM clean c JOIN ends e USING (run_id, epoch, metric)
  WHERE NOT EXISTS (SELECT 1 FROM run_metrics x WHERE x.run_id = c.run_id AND x.epoch <> c.epoch
                    AND x.logged_at > c.logged_at AND x.logged_at < e.last_at)
)"""

EPOCH_LOSS_SQL = ATTEMPT_CTES + """
SELECT run_id, epoch, count(*)::BIGINT AS batches, avg(value) AS mean_loss,
       sum(value * batch_size) / sum(batch_size::DOUBLE) AS weighted_loss
FROM attempts WHERE metric = 'train_loss_step' AND value IS NOT NULL GROUP BY run_id, epoch"""

BEST_EPOCH_SQL = CLEAN_CTES + """
SELECT run_id, arg_min(epoch, {'v': value, 'e': epoch})::INTEGER AS best_epoch, min(value) AS val_loss
FROM clean WHERE metric = 'val_loss' AND value IS NOT NULL AND NOT isnan(value) GROUP BY run_id"""

DIVERGED_RUNS_SQL = CLEAN_CTES + """
SELECT c.run_id, min(c.epoch)::INTEGER AS first_nan_epoch, count(*)::BIGINT AS nan_rows,
       any_value(r.learning_rate) AS learning_rate, any_value(r.d_model)::INTEGER AS d_model
FROM clean c LEFT JOIN training_runs r USING (run_id)
WHERE isnan(c.value) GROUP BY c.run_id"""

HYPERPARAMETER_COMPARISON_SQL = CLEAN_CTES + """,
best AS (SELECT run_id, min(value) AS best FROM clean
         WHERE metric = 'val_loss' AND value IS NOT NULL AND NOT isnan(value) GROUP BY run_id)
SELECT trainer, experiment_type, d_model, num_layers, num_heads,
       count(*)::BIGINT AS runs, count(b.best)::BIGINT AS scored_runs, min(b.best) AS best,
       avg(b.best) AS mean_best, arg_min(r.run_id, {'b': b.best, 'r': r.run_id})::BIGINT AS best_run
FROM training_runs r LEFT JOIN best b USING (run_id)
GROUP BY trainer, experiment_type, d_model, num_layers, num_heads"""

RESUMED_RUNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_metrics),
latest AS (SELECT *, max(logged_at) OVER (PARTITION BY run_id, epoch, metric, step) AS top FROM d),
lost AS (SELECT run_id, count(*) FILTER (WHERE logged_at < top) AS lost_rows FROM latest GROUP BY run_id),
redone AS (SELECT run_id, epoch FROM d WHERE metric = 'val_loss' GROUP BY run_id, epoch HAVING count(*) >= 2)
SELECT r.run_id, min(r.epoch)::INTEGER AS first_redone, max(r.epoch)::INTEGER AS last_redone,
       count(*)::INTEGER AS redone_epochs, any_value(coalesce(l.lost_rows, 0))::BIGINT AS lost_rows
FROM redone r LEFT JOIN lost l USING (run_id) GROUP BY r.run_id"""

LATE_METRIC_ARRIVALS_SQL = """
SELECT run_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(logged_at) > 3600000000)::BIGINT AS late_rows,
       max((epoch_us(received_at) - epoch_us(logged_at)) / 1000000.0)::DOUBLE AS max_delay,
       max(received_at) AS latest_received
FROM run_metrics GROUP BY run_id"""

_EARLY_STOP = """,
vals AS (SELECT run_id, epoch, max({'t': logged_at, 'r': received_at, 's': step, 'v': value}).v AS value
         FROM clean WHERE metric = 'val_loss' GROUP BY run_id, epoch),
flagged AS (
  SELECT *,
         min(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END)
           OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
         row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS pos
  FROM vals
),
improving AS (
  SELECT *, (value IS NOT NULL AND NOT isnan(value) AND (best_before IS NULL OR value < best_before)) AS improves
  FROM flagged
),
streaks AS (
  SELECT *, pos - coalesce(max(CASE WHEN improves THEN pos END)
                           OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
              AS streak
  FROM improving
),
stops AS (SELECT run_id, min(epoch) FILTER (WHERE streak >= 3) AS stop_epoch FROM streaks GROUP BY run_id),
early AS (
  SELECT s.run_id, any_value(s.stop_epoch)::INTEGER AS stop_epoch,
         max(k.epoch) FILTER (WHERE k.improves AND (s.stop_epoch IS NULL OR k.epoch < s.stop_epoch))::INTEGER
           AS last_improved
  FROM stops s JOIN streaks k USING (run_id) GROUP BY s.run_id
)"""

EARLY_STOP_SQL = CLEAN_CTES + _EARLY_STOP + """
SELECT run_id, stop_epoch, last_improved FROM early"""

TRAINING_RUN_SUMMARY_SQL = CLEAN_CTES + _EARLY_STOP + """,
epochs AS (SELECT run_id, count(*)::INTEGER AS epochs_run FROM vals GROUP BY run_id),
best AS (SELECT run_id, arg_min(epoch, {'v': value, 'e': epoch})::INTEGER AS best_epoch, min(value) AS best_val_loss
         FROM vals WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY run_id),
div AS (SELECT DISTINCT run_id FROM run_metrics n
        WHERE metric IN ('train_loss_step', 'val_loss') AND isnan(value) AND NOT EXISTS (
          SELECT 1 FROM run_metrics x WHERE x.run_id = n.run_id AND x.epoch = n.epoch AND x.metric = n.metric
          AND x.step = n.step AND x.logged_at > n.logged_at))
SELECT r.run_id, r.trainer, r.experiment_type, coalesce(e.epochs_run, 0)::INTEGER AS epochs_run,
       b.best_epoch, b.best_val_loss, s.stop_epoch AS early_stop_epoch, (d.run_id IS NOT NULL) AS diverged
FROM training_runs r LEFT JOIN epochs e USING (run_id) LEFT JOIN best b USING (run_id)
LEFT JOIN early s USING (run_id) LEFT JOIN div d USING (run_id)"""

STREAM_EPOCH_LOSSES_SQL = ATTEMPT_CTES + """,
keys AS (SELECT DISTINCT run_id, epoch FROM run_metrics),
steps AS (SELECT run_id, epoch, avg(value) AS train_loss,
                 sum(value * batch_size) / sum(batch_size::DOUBLE) AS train_loss_weighted
          FROM attempts WHERE metric = 'train_loss_step' AND value IS NOT NULL GROUP BY run_id, epoch),
te AS (SELECT run_id, epoch, max({'t': logged_at, 'r': received_at, 's': step, 'v': value}).v AS train_loss_epoch
       FROM attempts WHERE metric = 'train_loss_epoch' GROUP BY run_id, epoch),
vl AS (SELECT run_id, epoch, max({'t': logged_at, 'r': received_at, 's': step, 'v': value}).v AS val_loss
       FROM attempts WHERE metric = 'val_loss' GROUP BY run_id, epoch)
SELECT k.run_id, k.epoch, s.train_loss, s.train_loss_weighted, te.train_loss_epoch, vl.val_loss
FROM keys k LEFT JOIN steps s USING (run_id, epoch) LEFT JOIN te USING (run_id, epoch)
LEFT JOIN vl USING (run_id, epoch)"""

DIVERGENCE_ALERTS_SQL = """
SELECT run_id, arg_min(epoch, {'e': epoch, 'm': metric})::INTEGER AS first_epoch,
       arg_min(metric, {'e': epoch, 'm': metric}) AS first_metric, min(received_at) AS alerted_on
FROM run_metrics WHERE isnan(value) GROUP BY run_id"""
