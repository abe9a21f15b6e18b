"""Small invented tables that several tests share, and how they write and read them."""

import os

# Invented house sales for the tests: two CSV files with different column orders.
HOUSES_A = """Id,MSZoning,CentralAir,Area,Frontage,Floors,Note,SalePrice
1,RL,Y,100,10,1,NA,100000
2,RL,Y,120,NA,1,,200000
3,RL,Y,140,30,1,"corner, ""big"" lot",300000
4,RM,Y,160,20,1,None,400000
5,RM,Y,200,,1,N/A,600000
6,RL,Y,400,50,1,pool,1300000
7,NA,N,260,40,1,,700000
8,FV,,300,NA,1,,800000
"""

HOUSES_B = """CentralAir,Id,Area,MSZoning,Floors,Frontage,Note
Y,9,90,RL,1,15.5,
N,10,80,RH,1,NA,shed
"""


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    return folder


def rows(df, *cols):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]
