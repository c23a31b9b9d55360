-- The trial balance over the detail tables as they stand after the delivery, and then the feeds.
WITH delivered_postings AS MATERIALIZED (
    SELECT * FROM ft_posting_f UNION ALL SELECT * EXCLUDE (line_id) FROM {{load_posting_extract}}
),
delivered_snapshots AS MATERIALIZED {{loaded_snapshots}},
delivered_accounts AS MATERIALIZED {{loaded_accounts}},
delivered_rates AS MATERIALIZED {{loaded_rates}},
delivered_chart AS MATERIALIZED {{loaded_chart}},
final_postings AS MATERIALIZED (WITH ft_posting_f AS (FROM delivered_postings) FROM {{postings_with_feed}}),
final_accounts AS MATERIALIZED (WITH md_account_d AS (FROM delivered_accounts) FROM {{corrected_accounts}}),
final_rates AS MATERIALIZED (WITH md_exchange_rate_d AS (FROM delivered_rates) FROM {{corrected_rates}})
SELECT * FROM (
    WITH ft_posting_f AS (FROM final_postings), md_account_d AS (FROM final_accounts),
         md_exchange_rate_d AS (FROM final_rates), ft_balance_f AS (FROM delivered_snapshots),
         md_ledger_account_s AS (FROM delivered_chart)
    FROM {{f101_report}}
)
