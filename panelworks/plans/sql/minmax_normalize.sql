SELECT area_code, year, ind_emp_n, agr_emp_n, srv_emp_n, unemp_n, youth_unemp_n, net_user_n, mobile_sub_n, broadband_n FROM scaled
