WITH shown AS {{archived_headlines}} SELECT * FROM {{appended_posts}}
