"""Reference SQL (DuckDB) for account master data merges."""

_WINNERS = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY edit_id) AS k FROM account_edits) WHERE k = 1),
acc AS (SELECT * FROM e WHERE account IN (SELECT account FROM chart_accounts)
        AND field IN ('schedule', 'is_group', 'account_name', 'parent_account') {until}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account, field
                                                  ORDER BY changed_at DESC, edit_id DESC) AS r FROM acc)
      WHERE r = 1)
"""

ACCOUNT_MASTER_MERGE_SQL = _WINNERS.replace("{until}", "") + """
SELECT c.account, c.company,
  CASE WHEN wn.account IS NOT NULL THEN wn.new_value ELSE c.account_name END AS account_name,
  c.account_number,
  CASE WHEN wp.account IS NOT NULL THEN wp.new_value ELSE c.parent_account END AS parent_account,
  c.root_type, c.report_type, c.account_type,
  CASE WHEN wg.new_value = '1' THEN true WHEN wg.new_value = '0' THEN false ELSE c.is_group END AS is_group,
  CASE WHEN ws.account IS NOT NULL THEN CASE WHEN trim(ws.new_value) = '' THEN NULL ELSE ws.new_value END
       ELSE c.schedule END AS schedule,
  c.account_currency, c.disabled,
  greatest(c.modified, coalesce(greatest(ws.changed_at, wg.changed_at, wn.changed_at, wp.changed_at), c.modified)) AS modified
FROM chart_accounts c
LEFT JOIN w ws ON ws.account = c.account AND ws.field = 'schedule'
LEFT JOIN w wg ON wg.account = c.account AND wg.field = 'is_group'
LEFT JOIN w wn ON wn.account = c.account AND wn.field = 'account_name'
LEFT JOIN w wp ON wp.account = c.account AND wp.field = 'parent_account'
"""

ACCOUNT_TAGS_AS_OF_SQL = _WINNERS.replace(
    "{until}", "AND field = 'schedule' AND changed_at <= TIMESTAMP '2023-12-31 23:59:59.999999'") + """
SELECT c.account, c.company,
  CASE WHEN ws.account IS NOT NULL THEN CASE WHEN trim(ws.new_value) = '' THEN NULL ELSE ws.new_value END
       ELSE c.schedule END AS schedule
FROM chart_accounts c LEFT JOIN w ws ON ws.account = c.account
"""
