-- One row per application of the base with the bin of each of the 27 features.
SELECT application_id, label, max(bin) FILTER (WHERE feature = 'age') AS age_bin, max(bin) FILTER (WHERE feature = 'gender') AS gender_bin, max(bin) FILTER (WHERE feature = 'marital_status') AS marital_status_bin, max(bin) FILTER (WHERE feature = 'dependents') AS dependents_bin, max(bin) FILTER (WHERE feature = 'income') AS income_bin, max(bin) FILTER (WHERE feature = 'education') AS education_bin, max(bin) FILTER (WHERE feature = 'profession') AS profession_bin, max(bin) FILTER (WHERE feature = 'residence_type') AS residence_type_bin, max(bin) FILTER (WHERE feature = 'months_in_residence') AS months_in_residence_bin, max(bin) FILTER (WHERE feature = 'months_in_company') AS months_in_company_bin, max(bin) FILTER (WHERE feature = 'dpd90_6m') AS dpd90_6m_bin, max(bin) FILTER (WHERE feature = 'dpd60_6m') AS dpd60_6m_bin, max(bin) FILTER (WHERE feature = 'dpd30_6m') AS dpd30_6m_bin, max(bin) FILTER (WHERE feature = 'dpd90_12m') AS dpd90_12m_bin, max(bin) FILTER (WHERE feature = 'dpd60_12m') AS dpd60_12m_bin, max(bin) FILTER (WHERE feature = 'dpd30_12m') AS dpd30_12m_bin, max(bin) FILTER (WHERE feature = 'utilization') AS utilization_bin, max(bin) FILTER (WHERE feature = 'trades_6m') AS trades_6m_bin, max(bin) FILTER (WHERE feature = 'trades_12m') AS trades_12m_bin, max(bin) FILTER (WHERE feature = 'pl_trades_6m') AS pl_trades_6m_bin, max(bin) FILTER (WHERE feature = 'pl_trades_12m') AS pl_trades_12m_bin, max(bin) FILTER (WHERE feature = 'inquiries_6m') AS inquiries_6m_bin, max(bin) FILTER (WHERE feature = 'inquiries_12m') AS inquiries_12m_bin, max(bin) FILTER (WHERE feature = 'home_loan') AS home_loan_bin, max(bin) FILTER (WHERE feature = 'balance') AS balance_bin, max(bin) FILTER (WHERE feature = 'total_trades') AS total_trades_bin, max(bin) FILTER (WHERE feature = 'auto_loan') AS auto_loan_bin
FROM ({{feature_bins_long}}) GROUP BY application_id, label
