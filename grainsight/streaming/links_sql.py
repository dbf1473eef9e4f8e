"""DuckDB SQL equivalent of the final state of the link matching stream."""

from grainsight.plans.price_index_sql import PAGE_LINKS

STREAM_LINK_DOWNLOADS = f"""
SELECT page.download_id AS page_id, link, file.download_id AS file_id,
       (epoch_us(file.fetched_at) - epoch_us(page.fetched_at)) // 1000000 AS delay_seconds
FROM {PAGE_LINKS} page
LEFT JOIN (FROM downloads WHERE dataset = 'price_index' AND body IS NOT NULL) file
  ON file.url = link AND file.fetched_at BETWEEN page.fetched_at AND page.fetched_at + INTERVAL 1 HOUR
WHERE link IS NOT NULL"""
