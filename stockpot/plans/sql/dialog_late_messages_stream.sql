-- uses: dialog_requests
SELECT * FROM dialog_requests
