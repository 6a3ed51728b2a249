-- uses: bottom_up_by_type, rated_power_split
SELECT period, datacenter, locationname, type, it_energy,
       building_energy * type_share AS building_pool_mwh,
       group_mwh,
       type_share,
       if(abs(it_energy * type_share - group_mwh) <= 1e-12, 0, it_energy * type_share - group_mwh)
           AS it_pool_mwh
FROM meters
LEFT JOIN bottom_up_by_type USING (period, datacenter)
LEFT JOIN rated_power_split USING (period, datacenter, type)
