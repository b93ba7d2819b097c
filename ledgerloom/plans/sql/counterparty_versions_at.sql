SELECT * FROM counterparty
WHERE effective_from_date <= DATE '2024-04-01' AND effective_to_date > DATE '2024-04-01'
