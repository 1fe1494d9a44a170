WITH tallies (report, row_count, total) AS (
    SELECT 'Calc-Historical-Total', count(*), sum(qty) FROM daily_total_report
    UNION ALL
    SELECT 'Calc-Historical-Amazon', count(*), sum(qty) FROM daily_amazon_report
    UNION ALL
    SELECT 'Calc-Historical-Liquidation', count(*), sum(qty) FROM daily_liquidation_report
    UNION ALL
    SELECT 'Calc-Historical-Non-Amazon', count(*), sum(qty) FROM daily_non_amazon_report
    UNION ALL
    SELECT 'Calc-SUM-PPC-Orders', count(*), sum(ppc_orders) FROM ppc_totals
    UNION ALL
    SELECT 'Calc-Orders-portion', count(*), sum(portion) FROM sku_portions
    UNION ALL
    SELECT 'Calc-Historical-PPC.Reallocated', count(*), sum(qty) FROM monthly_ppc_report
    UNION ALL
    SELECT 'Calc-Historical-Org.Reallocated', count(*), sum(qty) FROM monthly_organic_report
    UNION ALL
    SELECT 'Output File', count(*), sum(sales_qty) FROM sales_summary
)
SELECT report, row_count, coalesce(total, 0)::DOUBLE AS total FROM tallies
