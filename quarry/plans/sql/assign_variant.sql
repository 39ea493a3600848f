SELECT customer_id AS user_id,
       CAST(('0x' || substr(md5('exp1:' || CAST(customer_id AS VARCHAR)), 1, 8))::UBIGINT AS BIGINT) AS hash_value,
       CASE WHEN CAST(('0x' || substr(md5('exp1:' || CAST(customer_id AS VARCHAR)), 1, 8))::UBIGINT AS BIGINT) % 2 = 0
            THEN 'control' ELSE 'treatment' END AS variant
FROM (SELECT DISTINCT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
