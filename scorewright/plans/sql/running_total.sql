-- Running rows and bads over the risk deciles.
SELECT bucket, n, cum_n, n_bad, cum_bad FROM ({{gain_calibration}})
