-- uses: geoip_country
SELECT wiki, page, revision, contributor, iso2, ts FROM geoip_country WHERE ns = 0
