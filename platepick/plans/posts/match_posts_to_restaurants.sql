SELECT post_id, tag, business_id, name, distance FROM tagged_posts JOIN tag_matches USING (tag)
