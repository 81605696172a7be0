-- The twenty heaviest users of that week.
-- uses: usage_by_user
SELECT (row_number() OVER (ORDER BY gb_scanned DESC, user_email))::integer AS position, *
FROM usage_by_user
QUALIFY position <= 20
