-- uses: completed_dialogs
SELECT * EXCLUDE (expires) FROM completed_dialogs WHERE NOT expires
