SELECT code, regexp_replace(code || 'wiki', '[^A-Za-z0-9]', '_', 'g') AS wiki,
    lang_name, local_name,
    try_cast(regexp_extract(
        replace(COLUMNS(['articles', 'total_pages', 'edits', 'accounts']), ',', ''),
        '^ *([0-9]{1,18}) *$', 1) AS BIGINT)
FROM editions
