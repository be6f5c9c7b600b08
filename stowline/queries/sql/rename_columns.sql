-- uses: stored_volumes
SELECT nm_id, vol AS volume_sm FROM stored_volumes
