SELECT status, total,
       (sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) * 0.01)::DECIMAL(12, 2)
           AS avg_amount,
       min_amount, max_amount
FROM (SELECT status, count(*) AS total, sum(amount * 100)::BIGINT AS cents, count(amount) AS priced,
             min(amount) AS min_amount, max(amount) AS max_amount
      FROM {{current_orders}} GROUP BY status)
