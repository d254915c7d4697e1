-- Bads captured per decile of descending risk, gain and cumulative lift.
SELECT bucket, n, n_bad, cum_bad, gain, lift FROM ({{gain_calibration}})
