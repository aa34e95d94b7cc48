-- uses: hits
SELECT request_id, rank, doc_key, id, score FROM hits WHERE rank <= 10
