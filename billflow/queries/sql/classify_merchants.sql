-- uses: name_labels
SELECT * FROM name_labels
