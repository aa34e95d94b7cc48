-- uses: checked_documents
SELECT check_id, unnest(missing) AS ingredient FROM checked_documents
