-- Month-end assets and liabilities on every level of the chart.
SELECT (4 - grouping(chapter) - grouping(section_number) - grouping(ledger1_account) - grouping(ledger_account))::INTEGER AS depth,
       chapter, section_number, ledger1_account, ledger_account, count(*) AS accounts,
       ifnull(sum(balance_out_rub) FILTER (direction = 1), 0)::DECIMAL(23,8) AS assets_rub,
       ifnull(sum(balance_out_rub) FILTER (direction = -1), 0)::DECIMAL(23,8) AS liabilities_rub
FROM {{typed_balances}} LEFT JOIN {{chart_at_month_end}} USING (ledger_account)
WHERE on_date = DATE '2018-01-31'
GROUP BY ROLLUP (chapter, section_number, ledger1_account, ledger_account)
