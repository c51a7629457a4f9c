-- uses: carried_directions
SELECT * FROM carried_directions
