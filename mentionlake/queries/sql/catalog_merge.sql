WITH $configuration
SELECT e.crypto_id, e.name, e.symbol, true AS is_active,
    CASE
        WHEN c.crypto_id IS NULL THEN 'inserted'
        WHEN c.name = e.name AND c.symbol IS NOT DISTINCT FROM e.symbol AND c.is_active
            THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM configured_coins e LEFT JOIN cryptocurrencies c ON c.crypto_id = e.crypto_id
UNION ALL
SELECT crypto_id, name, symbol, false, if(NOT is_active, 'unchanged', 'deactivated')
FROM cryptocurrencies ANTI JOIN configured_coins USING (crypto_id)
