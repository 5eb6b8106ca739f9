-- An expression: the words of the column content.
[lower(token) FOR token IN regexp_extract_all(content, '[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*')
 IF regexp_full_match(token, '\p{L}+')]
