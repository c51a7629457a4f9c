-- uses: judged
SELECT * FROM judged WHERE verdict = 'valid'
