-- The rows of a table "statements", once per amount, with its name, place in the table and value.
SELECT *, unnest(range(13)) AS place,
       unnest(['revenue', 'ebitda', 'ebit', 'net_income', 'total_assets', 'total_equity', 'total_debt',
               'cash_and_equiv', 'current_assets', 'current_liabilities', 'capex', 'operating_cash_flow',
               'shares_outstanding']) AS column_name,
       unnest([revenue, ebitda, ebit, net_income, total_assets, total_equity, total_debt, cash_and_equiv,
               current_assets, current_liabilities, capex, operating_cash_flow, shares_outstanding]) AS value
FROM statements
