SELECT bas_dd, asset_band, count(*) AS customer_cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY bas_dd) AS customer_share,
    sum(a.total_asset) AS total_asset, median(a.total_asset) AS median_asset
FROM {{customer_assets}} a
GROUP BY bas_dd, asset_band
