-- uses: updated_volumes
SELECT * FROM updated_volumes
