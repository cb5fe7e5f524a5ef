-- uses: category_ranking
SELECT * REPLACE (category_rank::INT AS category_rank) FROM category_ranking WHERE category_rank <= 10
