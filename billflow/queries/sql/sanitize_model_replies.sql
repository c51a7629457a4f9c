-- uses: answers
SELECT call_id, main_cat, outcome FROM answers
