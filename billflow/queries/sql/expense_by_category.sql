-- uses: category_ranking
SELECT * EXCLUDE (direction) FROM category_ranking WHERE direction = 1
