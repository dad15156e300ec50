SELECT DISTINCT model_version, hcc_code, 1 AS chronic_flag FROM hcc_catalog WHERE chronic_flag = 1
