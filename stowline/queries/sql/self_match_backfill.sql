-- uses: matched_pairs
SELECT * FROM matched_pairs
