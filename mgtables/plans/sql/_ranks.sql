substr(list_filter(lv, lambda x: starts_with(x, 'sk__'))[-1], 5) AS superkingdom,
substr(list_filter(lv, lambda x: starts_with(x, 'k__'))[-1], 4) AS kingdom,
substr(list_filter(lv, lambda x: starts_with(x, 'p__'))[-1], 4) AS phylum,
substr(list_filter(lv, lambda x: starts_with(x, 'c__'))[-1], 4) AS "class",
substr(list_filter(lv, lambda x: starts_with(x, 'o__'))[-1], 4) AS "order",
substr(list_filter(lv, lambda x: starts_with(x, 'f__'))[-1], 4) AS family,
substr(list_filter(lv, lambda x: starts_with(x, 'g__'))[-1], 4) AS genus,
substr(list_filter(lv, lambda x: starts_with(x, 's__'))[-1], 4) AS species
