"""The clean sample delivery: four employees, four departments, sixteen salary lines.

Names are invented; ids, positions, dates, departments, locations and
amounts are the ones whose published reports the tests reproduce.
"""

EMPLOYEES = [
    ("1001", "Milica", "Ćirić", "Data Analyst", "2020-01-15", "Analytics"),
    ("1002", "Đorđe", "Novak", "Backend Dev", "2019-07-01", "Engineering"),
    ("1003", "Ana", "Lukić", "HR Manager", "2021-03-10", "HR"),
    ("1004", "Petar", "Šarić", "Finance Lead", "2018-11-20", "Finance"),
]

DEPARTMENTS = [
    ("Analytics", "Novi Sad", "Jelena P."),
    ("Engineering", "Beograd", "Marko J."),
    ("HR", "Novi Sad", "Ivana S."),
    ("Finance", "Beograd", "Nikola R."),
]

_PAY = {"1001": [1200, 1250, 1300, 2700], "1002": [1800, 1850, 1900, 3000],
        "1003": [1600, 1600, 1650, 3100], "1004": [2000, 2100, 2100, 2950]}

SALARIES = [(eid, "2023", str(m + 1), str(amount)) for eid, amounts in _PAY.items()
            for m, amount in enumerate(amounts)]

SUMMARY_REPORT = [
    "Average gross salary by department",
    "department,avg_gross_salary",
    "Analytics,1612.5",
    "Engineering,2137.5",
    "Finance,2287.5",
    "HR,1987.5",
    "Count of employees by location",
    "location,num_employees",
    "Beograd,2",
    "Novi Sad,2",
    "Department with the longest tenure in months",
    "department,tenure_in_months",
    "Finance,80.0",
]

TOTALS_REPORT = [
    "AVERAGE GROSS SALARY BY DEPARTMENT,,,",
    "Row Labels,Average of gross_salary,,",
    'Analytics,"1,612.50",,',
    'Engineering,"2,137.50",,',
    'Finance,"2,287.50",,',
    'HR,"1,987.50",,',
    'Grand Total,"2,006.25",,',
    ",,,",
    ",,,",
    "COUNT OF EMPLOYEES BY LOCATION,,,",
    "Row Labels,Count of employees,,",
    "Beograd,2,,",
    "Novi Sad,2,,",
    "Grand Total,4,,",
    ",,,",
    ",,,",
    "DEPARTMENT WITH THE HIGHEST AVG TENURE IN MONTHS,,,",
    "Row Labels,Average of tenure_in_months,,",
    "Finance,80,,",
    "Grand Total,80,,",
]
