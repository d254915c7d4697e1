-- Latest bureau row per application by pulled_at; ties to the greater row in table order, NULL lowest.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY pulled_at DESC,
        dpd90_6m DESC NULLS LAST, dpd60_6m DESC NULLS LAST, dpd30_6m DESC NULLS LAST, dpd90_12m DESC NULLS LAST,
        dpd60_12m DESC NULLS LAST, dpd30_12m DESC NULLS LAST, utilization DESC NULLS LAST, trades_6m DESC NULLS LAST,
        trades_12m DESC NULLS LAST, pl_trades_6m DESC NULLS LAST, pl_trades_12m DESC NULLS LAST,
        inquiries_6m DESC NULLS LAST, inquiries_12m DESC NULLS LAST, home_loan DESC NULLS LAST, balance DESC NULLS LAST,
        total_trades DESC NULLS LAST, auto_loan DESC NULLS LAST, label DESC NULLS LAST) AS rn
    FROM bureau
) WHERE rn = 1
