-- Latest demographics row per application by loaded_at; ties to the greater row in table order, NULL lowest.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY loaded_at DESC,
        age DESC NULLS LAST, gender DESC NULLS LAST, marital_status DESC NULLS LAST, dependents DESC NULLS LAST,
        income DESC NULLS LAST, education DESC NULLS LAST, profession DESC NULLS LAST, residence_type DESC NULLS LAST,
        months_in_residence DESC NULLS LAST, months_in_company DESC NULLS LAST, label DESC NULLS LAST,
        applied_at DESC NULLS LAST) AS rn
    FROM demographics
) WHERE rn = 1
