-- uses: last_labels
SELECT * FROM last_labels
