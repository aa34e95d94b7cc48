-- uses: shortfalls
SELECT request_id, missing[1] AS buy, count(*) AS unlocked, min(id) AS example_id
FROM shortfalls
WHERE len(missing) = 1
GROUP BY request_id, buy
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY unlocked DESC, buy) = 1
