-- Month-of-year flags m_2..m_12 of every prepared row (January is all zero).
SELECT merchant_id, CAST(date_trunc('month', date) AS DATE) AS date,
       CAST(month(date) = 2 AS INTEGER) AS m_2, CAST(month(date) = 3 AS INTEGER) AS m_3,
       CAST(month(date) = 4 AS INTEGER) AS m_4, CAST(month(date) = 5 AS INTEGER) AS m_5,
       CAST(month(date) = 6 AS INTEGER) AS m_6, CAST(month(date) = 7 AS INTEGER) AS m_7,
       CAST(month(date) = 8 AS INTEGER) AS m_8, CAST(month(date) = 9 AS INTEGER) AS m_9,
       CAST(month(date) = 10 AS INTEGER) AS m_10, CAST(month(date) = 11 AS INTEGER) AS m_11,
       CAST(month(date) = 12 AS INTEGER) AS m_12
FROM merchant_months
WHERE merchant_id IS NOT NULL
