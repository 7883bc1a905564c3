"""DuckDB SQL reference queries for `loadwright.plans.members`."""

from loadwright.plans.landing_sql import PEOPLE

GOLD_SUBSCRIBERS = """
SELECT row_number() OVER (ORDER BY loyalty.points DESC NULLS LAST, member_id) AS result_pos,
       member_id, member_name, profile.city AS city, profile.contact.email AS email
FROM members WHERE loyalty.tier = 'gold' AND list_contains(interests, 'newsletter')
"""

FIRST_PHONE_USER = """
SELECT member_id, member_name, profile.age AS age, loyalty.tier AS tier FROM members
WHERE profile.age >= 40
  AND len([d FOR d IN devices IF d.kind = 'phone' AND d.last_seen >= TIMESTAMP '2024-01-01']) > 0
QUALIFY member_id = min(member_id) OVER ()
"""

MEMBERS_AFTER_PROMOTION = """
SELECT member_id, member_name,
       CASE WHEN hit THEN {age: profile.age, city: profile.city,
                           contact: {email: profile.contact.email, opt_in: false}}
            ELSE profile END AS profile,
       CASE WHEN hit THEN {tier: 'gold', points: loyalty.points} ELSE loyalty END AS loyalty,
       CASE WHEN hit THEN NULL ELSE interests END AS interests
FROM (SELECT *, loyalty.tier = 'silver' AND loyalty.points >= 2000 AS hit FROM members)
"""

MEMBERS_AFTER_ONE_UPDATE = """
SELECT member_id, member_name,
       CASE WHEN hit AND profile.contact IS NOT NULL
            THEN {age: profile.age, city: profile.city,
                  contact: {email: NULL::VARCHAR, opt_in: profile.contact.opt_in}}
            ELSE profile END AS profile,
       CASE WHEN hit THEN {tier: loyalty.tier, points: 10::BIGINT} ELSE loyalty END AS loyalty,
       interests
FROM (SELECT *, member_id = (SELECT min(member_id) FROM members WHERE loyalty.tier = 'basic') AS hit
      FROM members)
"""

MEMBERS_AFTER_ENROLMENT = f"""
SELECT member_id, member_name, NULL::BIGINT AS age, NULL::VARCHAR AS city, loyalty.tier AS tier
FROM members
UNION ALL
SELECT id, name, age, city, NULL FROM ({PEOPLE})
WHERE id IS NOT NULL AND id NOT IN (SELECT member_id FROM members)
QUALIFY count(*) OVER (PARTITION BY id) = 1
"""

ALL_MEMBERS = (
    "SELECT member_id, member_name, profile, loyalty, interests, devices FROM members"
)

FLAT_MEMBERS = """
WITH elements AS (
    SELECT member_id, 'interests' AS list_name, generate_subscripts(interests, 1) - 1 AS list_pos,
           unnest(interests) AS element
    FROM members
    UNION ALL
    SELECT member_id, 'devices', generate_subscripts(devices, 1) - 1, unnest(devices).kind
    FROM members)
SELECT member_id, profile.age AS profile_age, profile.city AS profile_city,
       profile.contact.opt_in AS profile_contact_opt_in, loyalty.tier AS loyalty_tier,
       loyalty.points AS loyalty_points, list_name, list_pos::INTEGER AS list_pos, element
FROM members LEFT JOIN elements USING (member_id)
"""
