SELECT *
FROM pages_in_tag_order
