SELECT DISTINCT page_id, item_pos, url FROM social_staging ANTI JOIN social_mentions USING (url)
