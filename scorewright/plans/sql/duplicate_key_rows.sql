-- Second and later rows of each repeated bureau key, ordered by pulled_at then the other columns.
WITH r AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY application_id
        ORDER BY pulled_at, dpd90_6m NULLS FIRST, dpd60_6m NULLS FIRST, dpd30_6m NULLS FIRST,
                 dpd90_12m NULLS FIRST, dpd60_12m NULLS FIRST, dpd30_12m NULLS FIRST, utilization NULLS FIRST,
                 trades_6m NULLS FIRST, trades_12m NULLS FIRST, pl_trades_6m NULLS FIRST, pl_trades_12m NULLS FIRST,
                 inquiries_6m NULLS FIRST, inquiries_12m NULLS FIRST, home_loan NULLS FIRST, balance NULLS FIRST,
                 total_trades NULLS FIRST, auto_loan NULLS FIRST, label NULLS FIRST) AS INTEGER) AS occurrence
    FROM bureau
)
SELECT * FROM r WHERE occurrence >= 2
