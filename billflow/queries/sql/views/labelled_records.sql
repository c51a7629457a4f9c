-- uses: valid_records, name_labels
SELECT * FROM valid_records JOIN name_labels USING (counterparty)
