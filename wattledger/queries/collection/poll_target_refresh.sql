-- uses: host_consoles
-- The path of the Redfish power resource on a console, by the vendor's exact spelling.
WITH endpoints(vendor, path) AS (
    VALUES ('DELL', '/redfish/v1/Chassis/System.Embedded.1/Power'),
           ('DELL EMC', '/redfish/v1/Chassis/System.Embedded.1/Power'),
           ('DELLEMC', '/redfish/v1/Chassis/System.Embedded.1/Power'),
           ('HEWLETT PACKARD', '/redfish/v1/chassis/1/power'),
           ('HEWLETT-PACKARD', '/redfish/v1/chassis/1/power'),
           ('LENOVO', '/redfish/v1/Chassis/1/Power')
)
SELECT period, hostname, vendor, model, console_fqdn, 'https://' || console_fqdn || path AS url
FROM host_consoles JOIN endpoints USING (vendor)
WHERE console_fqdn IS NOT NULL
