-- uses: fetch_publish
SELECT fetch_id, from_default, count(*) AS records FROM fetch_publish GROUP BY ALL
