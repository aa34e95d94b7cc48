-- uses: checked_documents
SELECT check_id, len(need) - len(missing) AS matched, len(need) AS needed FROM checked_documents
