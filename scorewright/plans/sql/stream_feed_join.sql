-- Forms matched to bureau pulls: same key, same or both-null label, pulled within 90 days of loading.
SELECT d.application_id, d.label, d.loaded_at, b.pulled_at, d.age, d.income, b.dpd30_12m, b.utilization
FROM demographics d JOIN bureau b
  ON d.application_id = b.application_id AND d.label IS NOT DISTINCT FROM b.label
 AND b.pulled_at >= d.loaded_at - INTERVAL 90 DAYS AND b.pulled_at <= d.loaded_at + INTERVAL 90 DAYS
