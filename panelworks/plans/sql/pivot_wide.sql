SELECT area_code, area_name, is_benchmark, year, ind_emp, agr_emp, srv_emp, unemp, youth_unemp, net_user, mobile_sub, broadband FROM wide
