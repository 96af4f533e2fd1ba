"""Reports over the core relations, read from a store or derived directly from records.

Parameters are named after the relations: ``primary_tags`` has one tag per article,
``article_country`` and ``article_province`` have the columns ``(wiki, page, gid)``, and
``revisions`` has one row per revision.
"""
