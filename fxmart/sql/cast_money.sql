SELECT operation_id, amount, CAST(amount AS DECIMAL(16,2)) AS amount_money FROM txn_staged
