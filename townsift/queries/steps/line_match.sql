SELECT company_id, address,
       contains(address, chr(10) || 'ENGLAND,') AS england,
       contains(address, chr(10) || 'SCOTLAND,') AS scotland,
       contains(address, chr(10) || 'WALES,') AS wales,
       contains(address, chr(10) || 'NORTHERN IRELAND,') AS northern_ireland
FROM raw_addresses
